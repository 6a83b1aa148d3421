"""Weekly outbreak trend and wave analyses by country."""
