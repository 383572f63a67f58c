"""Test that file writers give the same output when every task fails twice. Texts are synthetic.

Task retries require a dedicated Spark session, so the test runs this module in a subprocess.
"""

import os
import subprocess
import sys
from contextlib import contextmanager
from pathlib import Path

from pyspark import TaskContext

from candlehouse.llm import queries, token_records, warc
from candlehouse.llm.shared_files import create_file
from candlehouse.llm.token_encoder import TokenEncoder
from candlehouse.session import build_session
from tests.helpers import collect_sorted
from tests.llm.samples import documents, random_text


def dying_file(location):
    """Kill the worker just before the file commit on attempt 0, and just after it on attempt 1."""
    attempt = TaskContext.get().attemptNumber()
    with create_file(location) as stream:
        yield stream
        if attempt == 0:
            stream.flush()
            os._exit(1)
    if attempt == 1:
        os._exit(1)


def run_round_trips(spark, output_dir):
    docs_df = documents(spark, [random_text(i % 20, 100) for i in range(60)])
    encoder = TokenEncoder(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    token_records.write_token_records(
        docs_df, f"{output_dir}/tokens", encoder, queries.EOS_TOKEN_ID, shards=3
    )
    pages_df = docs_df.selectExpr(
        "doc_id AS page_id", "string(doc_id) AS url", "text AS html"
    )
    return (
        warc.write_warc(pages_df, f"{output_dir}/warc"),
        collect_sorted(
            warc.read_warc(spark, f"{output_dir}/warc"),
            "page_id",
            "refers_to",
            "payload",
        ),
        collect_sorted(token_records.read_token_records(spark, f"{output_dir}/tokens")),
    )


def assert_matches_failure_free_run(base_dir):
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": f"{base_dir}/scratch",
    }
    spark = build_session("local[3,3]", conf)
    baseline = run_round_trips(spark, f"{base_dir}/undisturbed")
    warc.create_file = token_records.create_file = lambda path: contextmanager(
        dying_file
    )(path)
    assert run_round_trips(spark, f"{base_dir}/disturbed") == baseline


def test_writers_recover_from_task_failures(tmp_path):
    command = [sys.executable, "-m", __name__, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=600)
    for subdir in ("tokens/records", "warc"):
        assert len(list(tmp_path.glob(f"disturbed/{subdir}/_*"))) == 3


if __name__ == "__main__":
    assert_matches_failure_free_run(sys.argv[1])
