"""Writing result tables as CSV and JSON files for other tools.

Array and struct columns are serialised as JSON text in CSV (CSV has no
nested types); the JSON-lines copy keeps them nested. Each write goes to a
fresh folder, so a re-run never mixes files of two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


#: A quote within a value is doubled, as in RFC 4180, which other tools expect.
CSV_FORMAT = {"header": True, "escape": '"'}


def csv_ready(frame: DataFrame) -> DataFrame:
    """Nested columns as JSON text, everything else as plain text."""
    cols = []
    for field in frame.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(c).alias(field.name))
        else:
            cols.append(c.cast("string").alias(field.name))
    return frame.select(*cols)


def write_report(frame: DataFrame, folder: str) -> dict[str, str]:
    """Write ``frame`` once as CSV with a header and once as JSON lines."""
    folder = folder.rstrip("/")
    paths = {"csv": f"{folder}/csv", "json": f"{folder}/json"}
    # The result is computed once, into the JSON copy; the CSV is written from that copy.
    frame.write.mode("errorifexists").json(paths["json"])
    written = frame.sparkSession.read.schema(frame.schema).json(paths["json"])
    csv_ready(written).write.mode("errorifexists").options(**CSV_FORMAT).csv(paths["csv"])
    return paths


def read_csv_text(spark, path: str, columns: list[str]) -> DataFrame:
    """A CSV written by ``write_report`` read back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True).csv(path)
