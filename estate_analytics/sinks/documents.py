"""Export DataFrames as JSON documents for import into a document store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.entities import DOCUMENT_ID, DOCUMENT_PATHS, OBJECT_ID_FIELD
from estate_analytics.sinks.filesystem import write_text
from estate_analytics.sinks.warehouse import Warehouse

# Stored next to an export's version directories so external readers can find the current one.
CURRENT_POINTER_FILE = "_CURRENT"


def export_documents(
    df: DataFrame, warehouse: Warehouse, name: str, key: str = DOCUMENT_ID
) -> DataFrame:
    """Overwrite an export and return the written documents with the columns of ``df``.

    ``key`` becomes ``_id``: a nested object ID if it is the document ID, or a plain value if it is
    a grouping key. The output is JSON Lines, and reading the files in name order preserves row order.
    """
    field_paths = {column: DOCUMENT_PATHS.get(column, column) for column in df.columns}
    if key == DOCUMENT_ID:
        id_col = F.struct(F.col(key).alias(OBJECT_ID_FIELD))
    else:
        id_col, field_paths[key] = F.col(key), "_id"

    fields = [
        F.col(column).alias(path)
        for column, path in field_paths.items()
        if column != key
    ]
    export = warehouse.export(name)
    written_df = export.replace(df.select(id_col.alias("_id"), *fields))
    (current_version,) = export.current_versions()
    write_text(
        export.spark,
        f"{export.path}/{CURRENT_POINTER_FILE}",
        current_version.path.rpartition("/")[2],
    )
    return written_df.select(
        *[F.col(path).alias(column) for column, path in field_paths.items()]
    )
