"""Models reach executors that do not have the library installed."""

import pickle
import subprocess
import sys
from types import SimpleNamespace

import numpy as np

from registerflow.llm import quality
from registerflow.llm.sharing import broadcast_by_value

SCORING_SCRIPT = """
import pickle, sys, pyarrow
sys.modules["registerflow"] = None
print(pickle.load(sys.stdin.buffer).probabilities(pyarrow.array(["some words"]))[0])
"""


def test_a_shared_model_scores_in_a_process_that_cannot_import_the_library():
    session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    sent = broadcast_by_value(session, quality.Model(np.zeros(64), longest_ngram=2))
    assert (
        float(
            subprocess.run(
                [sys.executable, "-c", SCORING_SCRIPT], input=sent, capture_output=True
            ).stdout
        )
        == 0.5
    )
