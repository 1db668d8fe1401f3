from collections import Counter
from unittest.mock import patch

from lentigo.operators.frames import create_local_df
from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tiered_runs import GroupLog

LOG_SCHEMA = "image_id string, patient_id string, value double"


def test_compaction_and_batch_replay_preserve_rows_exactly_once(spark, tmp_path):
    batches = [
        [(f"{n}-{i}", [None, "hot", "hot", f"p{n}"][i % 4], float(i)) for i in range(8)]
        * 2
        for n in range(5)
    ]
    batches[2] = []
    log = GroupLog(
        OutputFolder(spark, str(tmp_path)),
        create_local_df(spark, [], LOG_SCHEMA).schema,
    )
    with patch("lentigo.sources.tiered_runs.RUNS_PER_MERGE", 2):
        for batch_id in (0, 1, 1, 2, 3, 3, 4):
            log.add(create_local_df(spark, batches[batch_id], LOG_SCHEMA), batch_id)
        rows = [row for batch in batches for row in batch]
        assert Counter(map(tuple, log.read(4).collect())) == Counter(rows)
        assert {path.split("/")[-2] for path in log.read(4).inputFiles()} == {
            "run-3",
            "run-4",
        }
        for patient_ids in ([], [None, "p0", "unknown"], ["hot", "hot"]):
            matched_df = log.around(
                create_local_df(
                    spark, [(key,) for key in patient_ids], "patient_id string"
                ),
                4,
            )
            assert Counter(map(tuple, matched_df.collect())) == Counter(
                row for row in rows if row[1] in patient_ids
            )


def test_lookup_skips_rows_of_unrelated_groups(spark, tmp_path):
    df = spark.range(100_000).selectExpr(
        "string(id) AS image_id", "string(id % 5000) AS patient_id", "sin(id) AS x"
    )
    log = GroupLog(OutputFolder(spark, str(tmp_path)), df.schema)
    with patch("lentigo.sources.tiered_runs.ROW_GROUP_BYTES", 1 << 13):
        log.add(df, 0)
    matched_df = log.around(spark.range(20).toDF("patient_id"), 0)
    group_sizes = Counter(row.patient_id for row in matched_df.collect())
    assert set(group_sizes) >= set(map(str, range(20))) and set(
        group_sizes.values()
    ) == {20}
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 400 <= scan.metrics().apply("numOutputRows").value() < 15_000
