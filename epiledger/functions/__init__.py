"""JVM-native column expressions that never raise on bad data, with ANSI mode on or off."""
