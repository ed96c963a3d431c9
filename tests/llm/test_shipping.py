"""Objects broadcast to executors must deserialize without this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from churnloom.llm.decontamination import BenchmarkIndex
from churnloom.llm.language_id import LanguageModel
from churnloom.llm.token_files import TokenShard
from churnloom.llm.tokenizing import TextEncoder
from churnloom.llm.toxicity import ToxicityFeaturizer


def test_executor_classes_unpickle_without_package_installed():
    pickled = cloudpickle.dumps(
        [BenchmarkIndex, LanguageModel, TokenShard, TextEncoder, ToxicityFeaturizer]
    )
    script = "import pickle, sys; sys.modules['churnloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)
