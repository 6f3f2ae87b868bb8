"""A long chain of edits under a small driver heap, in a process of its own."""

from __future__ import annotations

import os
import subprocess
import sys

CHAIN = """
import sys
from omoplift.llm.near_duplicates import near_duplicate_classes
from omoplift.session import build_session

spark = build_session("local[4]", "long-chain", {"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": sys.argv[1]})
words, texts = [f"word{i}" for i in range(60)], []
for i in range(400):
    words[i * 7 % 60] = f"edit{i}"
    texts.append((i, " ".join(words)))
classes = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string"))
print("classes", classes.select("class_id").distinct().count(), "rows", classes.count())
"""


def test_a_chain_of_edits_is_one_class(tmp_path):
    """Each of 400 texts is a small edit of the one before; made up for the test."""
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path), "PYSPARK_SUBMIT_ARGS": "--driver-memory 750m pyspark-shell"}
    done = subprocess.run([sys.executable, "-c", CHAIN, str(tmp_path)], env=env, capture_output=True, text=True)
    assert "classes 1 rows 400" in done.stdout, done.stderr[-3000:]
