from __future__ import annotations

import subprocess
import sys

from pyspark import cloudpickle

from epiledger.llm import (
    bpe,
    hamming_join,
    html_extraction,
    language,
    pii,
    suffix_dedup,
    top_k,
)


def test_operators_unpickle_without_library_installed(tmp_path):
    operators = [
        bpe.BytePairCodec,
        hamming_join.hamming_links,
        html_extraction.extract_main_text,
        language.LanguageModel,
        pii.mask_pii,
        suffix_dedup.remove_repeated_passages,
        top_k.top_k,
    ]
    script = "import pickle, sys; sys.modules['epiledger'] = None; pickle.load(sys.stdin.buffer)"
    pickled_operators = cloudpickle.dumps(operators)
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_operators,
        cwd=tmp_path,
        check=True,
    )
