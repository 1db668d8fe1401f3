"""Read and write the submission CSV: a header (``image_id,target`` by default) and one row per lesion."""

from pyspark.sql import DataFrame

from lentigo.functions.sql import quoted
from lentigo.sources.outputs import OutputFolder

_SUBMISSION_NAME = "submission"


def write_submission(
    scores_df: DataFrame,
    out: OutputFolder,
    single_file: bool = False,
    id_column: str = "image_id",
) -> None:
    """Write one file per partition or, with ``single_file``, one file sorted by ID. ``id_column`` is the ID header."""
    submission_df = scores_df.select("image_id", "target").toDF(id_column, "target")
    out.write_csv(
        _SUBMISSION_NAME,
        submission_df,
        one_file_ordered_by=quoted(id_column) if single_file else None,
    )


def read_submission(folder: OutputFolder, id_column: str = "image_id") -> DataFrame:
    """Read a submission written by ``write_submission``."""
    return folder.read_csv(
        _SUBMISSION_NAME, f"{quoted(id_column)} string, target double"
    )
