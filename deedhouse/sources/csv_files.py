"""Parse sales CSV files into records, and export sales as CSV that round-trips losslessly.

Input files are parsed with regular expressions rather than Spark's CSV reader. That reader infers one line ending per
file and rewrites line breaks inside quotes, which would merge records in files with mixed line endings and alter owner
names.
"""

import re
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    length,
    lit,
    ltrim,
    posexplode,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

from deedhouse.functions.values import empty_to_null, format_us_date
from deedhouse.operators.records import (
    RECORD_PROBLEMS,
    validate_sale_fields,
    prevent_inlining,
    to_rejects,
)
from deedhouse.schemas import CSV_HEADER, SALE_COLUMNS, SALES_FILES, ddl
from deedhouse.sources.folders import Folder

_QUOTED = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
# A quote opens a quoted field only at the start of a field, and only if it is later closed. Other quotes are literal.
_FIELD = f'(?:"{_QUOTED}")?+{_UNQUOTED}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_OPEN_FIELD = rf'"{_QUOTED}\z'
_UP_TO_OPEN_FIELD = f"(?:(?!{_OPEN_FIELD}){_FIELD},)*+{_OPEN_FIELD}"

# Per-line patterns for the same grammar. In order, they match a line that starts outside quotes and ends inside, one
# that starts inside and closes that field, and one that starts and ends inside.
OPENS_FIELD = rf"\A{_UP_TO_OPEN_FIELD}"
CLOSES_FIELD = rf'\A{_QUOTED}"'
ENDS_INSIDE_FIELD = rf'\A{_QUOTED}(?:\z|"{_UNQUOTED},{_UP_TO_OPEN_FIELD})'

_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
EXPORT_POINTERS = "_exports"
_EXPORT_POINTER = f"{EXPORT_POINTERS}/{{:06d}}"
_EXPORT_FOLDER = re.compile("export-[0-9a-f]{12}")
# Multiline CSV is not splittable and is read by one task per file, so exported files are kept small.
_RECORDS_PER_FILE = 500_000


def split_csv_records(files: DataFrame) -> DataFrame:
    """Split `csv_text` into one row per `record`, skipping each file's header and empty lines."""
    text = concat(ltrim("csv_text", lit("\N{BYTE ORDER MARK}")), lit("\n"))
    records = posexplode(regexp_extract_all(text, lit(_RECORD), 0)).alias(
        "record_pos", "record"
    )
    return (
        files.select("*", records)
        .filter(col("record_pos") > 0)
        .drop("csv_text", "record_pos")
    )


def check_csv_records(records: DataFrame) -> DataFrame:
    """Split each `record` into fields and validate them against the seven-column sale schema, without trimming."""
    fields = regexp_extract_all(concat(lit(","), "record"), lit(f",({_FIELD})"), 1)
    unquoted = records.withColumn(
        "fields", prevent_inlining(transform(fields, _unquote))
    )
    return validate_sale_fields(unquoted, raw=col("record")).drop("record")


def build_record_rejects(validated: DataFrame) -> DataFrame:
    """Build rejects for invalid records, each with its file id and raw text."""
    return to_rejects(validated, SALES_FILES.name, "file_id", col("raw"))


def summarize_file_validation(files: DataFrame, validated: DataFrame) -> DataFrame:
    """Return one row per file, including empty files, with counts of accepted records and of rejects by reason."""
    counts = {
        "n_records": F.count("*"),
        "n_accepted": count_if(col("problem").isNull()),
        **{
            f"n_{problem}": count_if(col("problem") == problem)
            for problem in RECORD_PROBLEMS
        },
    }
    counts_by_file = validated.groupBy("file_id").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    summary = (
        files.select("file_id", "file_name")
        .join(counts_by_file, "file_id", "left")
        .fillna(0, list(counts))
    )
    return summary.withColumn("is_clean", col("n_accepted") == col("n_records"))


def export_sales(sales: DataFrame, destination: str) -> str:
    """Write the sale columns as CSV files with a header, superseding the destination's previous export.

    The files are written to a new subfolder, whose path is returned. It becomes the current export only once complete,
    so a failed export leaves the previous one current and nothing at the destination is ever deleted. All readers in
    this library skip the other subfolders.
    """
    folder = Folder(sales.sparkSession, destination)
    name = f"export-{uuid4().hex[:12]}"
    formatted = sales.withColumn("sales_date", format_us_date(col("sales_date")))
    export_df = formatted.select(
        *[empty_to_null(col(column)) for column in SALE_COLUMNS]
    ).toDF(*CSV_HEADER)
    export_df.write.options(maxRecordsPerFile=_RECORDS_PER_FILE, **_DIALECT).csv(
        f"{folder.uri}/{name}",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    folder.publish_text(
        _EXPORT_POINTER.format(folder.count_numbered(_EXPORT_POINTER) + 1), name
    )
    return f"{folder.uri}/{name}"


def current_export(spark: SparkSession, destination: str) -> str:
    """Return the path of the destination's latest complete export."""
    folder = Folder(spark, destination)
    n_exports = folder.count_numbered(_EXPORT_POINTER)
    if not n_exports:
        raise FileNotFoundError(f"nothing has been exported to {destination}")
    return f"{folder.uri}/{folder.read_text(_EXPORT_POINTER.format(n_exports))}"


def is_stale_export(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains a superseded or incomplete export."""
    destination, _, name = folder.rpartition("/")
    try:
        return bool(_EXPORT_FOLDER.fullmatch(name)) and not current_export(
            spark, destination
        ).endswith(name)
    except FileNotFoundError:
        return False


def read_export(spark: SparkSession, destination: str) -> DataFrame:
    """Read the current export with all columns as strings and empty fields as null."""
    reader = spark.read.schema(ddl(dict.fromkeys(SALE_COLUMNS, "string"))).options(
        multiLine=True, **_DIALECT
    )
    return reader.csv(current_export(spark, destination))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).otherwise(field)
