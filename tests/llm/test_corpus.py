import time
from pathlib import Path

from starstream.llm import corpus


def test_stage_cleans_up_shuffle_files_and_preserves_session_config(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    staged_df = corpus.stage(spark.range(100).repartition(3))
    assert len(staged_df.collect()) == 100
    assert spark.conf.getAll == conf_before
    # Executors delete shuffle files asynchronously, so poll until they are gone.
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before:
        assert time.monotonic() < deadline
        time.sleep(0.05)
