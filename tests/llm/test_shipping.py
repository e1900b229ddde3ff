"""Corpus jobs bring the library to workers that do not have it."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from flowguard.llm import ball_means, bag_ranking, longest_first, marked_words, near_copies, phrase_parsing, repetition, restaurants, token_counts, token_files
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", sys.argv[3]).getOrCreate())
for job in {jobs}:
    assert job(spark, sys.argv[2]).count() > 0, job
"""
JOBS = ["ball_means.code_report", "bag_ranking.ranking_report", "longest_first.search_report", "marked_words.piece_report", "near_copies.near_copy_report",
        "phrase_parsing.repeat_report", "repetition.repetition_report", "restaurants.score_report", "token_counts.token_count_report", "token_files.token_file_report"]


def run(job, data_dir, folder):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = SCRIPT.replace("{jobs}", f"[{job}]")
    return subprocess.run([sys.executable, "-c", script, ROOT, f"{data_dir}/sf0.001", str(folder / "shared")], cwd=folder, env=env, capture_output=True, text=True)


def test_jobs_run_where_workers_lack_the_library(data_dir, tmp_path):
    found = run(", ".join(JOBS), data_dir, tmp_path)
    assert found.returncode == 0, found.stderr[-2000:]
