"""Export lines: reading bulk NDJSON exports, stripping lines and parsing JSON.

A bulk export is a folder of gzip NDJSON files, one file per feed, named
``Mimic<Feed>.ndjson.gz``. The file name, not the resource's ``resourceType``,
decides which table a line feeds. Lines are kept as
``(source_file, line_number, content)`` with 1-based physical line numbers, so a
rejected record can always be traced back to its file and line.

Lines can come from the gzip files themselves (:func:`scan_ndjson_gz`) or from
Parquet tables that already hold one row per physical line
(:func:`read_line_tables`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.values import WHITESPACE

# The eight Parquet tables of raw export lines and the feeds each one holds.
LINE_TABLES: tuple[str, ...] = (
    "site_lines",
    "formulary_lines",
    "patient_lines",
    "encounter_lines",
    "clinical_lines",
    "lab_lines",
    "chart_lines",
    "medication_lines",
)


@dataclass(frozen=True)
class Feed:
    """One export feed: its file-name part, target table and expected resourceType."""

    name: str
    table: str
    resource_type: str
    line_table: str

    @property
    def file_name(self) -> str:
        return f"Mimic{self.name}.ndjson.gz"


# The 29 feeds: file-name part, target table, required resourceType, line table.
FEEDS: tuple[Feed, ...] = (
    Feed("Organization", "organization", "Organization", "site_lines"),
    Feed("Location", "location", "Location", "site_lines"),
    Feed("Patient", "patient", "Patient", "patient_lines"),
    Feed("Encounter", "encounter", "Encounter", "encounter_lines"),
    Feed("EncounterED", "encounter_ed", "Encounter", "encounter_lines"),
    Feed("EncounterICU", "encounter_icu", "Encounter", "encounter_lines"),
    Feed("Medication", "medication", "Medication", "formulary_lines"),
    Feed("MedicationMix", "medication_mix", "Medication", "formulary_lines"),
    Feed("MedicationRequest", "medication_request", "MedicationRequest", "medication_lines"),
    Feed("Specimen", "specimen", "Specimen", "clinical_lines"),
    Feed("Condition", "condition", "Condition", "clinical_lines"),
    Feed("ConditionED", "condition_ed", "Condition", "clinical_lines"),
    Feed("Procedure", "procedure", "Procedure", "clinical_lines"),
    Feed("ProcedureED", "procedure_ed", "Procedure", "clinical_lines"),
    Feed("ProcedureICU", "procedure_icu", "Procedure", "clinical_lines"),
    Feed("ObservationLabevents", "observation_labevents", "Observation", "lab_lines"),
    Feed("ObservationMicroTest", "observation_micro_test", "Observation", "lab_lines"),
    Feed("ObservationMicroOrg", "observation_micro_org", "Observation", "lab_lines"),
    Feed("ObservationMicroSusc", "observation_micro_susc", "Observation", "lab_lines"),
    Feed("ObservationChartevents", "observation_chartevents", "Observation", "chart_lines"),
    Feed("ObservationDatetimeevents", "observation_datetimeevents", "Observation", "chart_lines"),
    Feed("ObservationOutputevents", "observation_outputevents", "Observation", "chart_lines"),
    Feed("ObservationED", "observation_ed", "Observation", "chart_lines"),
    Feed("ObservationVitalSignsED", "observation_vital_signs_ed", "Observation", "chart_lines"),
    Feed("MedicationDispense", "medication_dispense", "MedicationDispense", "medication_lines"),
    Feed("MedicationDispenseED", "medication_dispense_ed", "MedicationDispense", "medication_lines"),
    Feed("MedicationAdministration", "medication_administration", "MedicationAdministration", "medication_lines"),
    Feed("MedicationAdministrationICU", "medication_administration_icu", "MedicationAdministration",
         "medication_lines"),
    Feed("MedicationStatementED", "medication_statement_ed", "MedicationStatement", "medication_lines"),
)

FEED_BY_NAME: dict[str, Feed] = {f.name: f for f in FEEDS}
FEED_BY_TABLE: dict[str, Feed] = {f.table: f for f in FEEDS}

_FEED_PATTERN = r"(?:^|/)Mimic([A-Za-z]+)\.ndjson\.gz$"
_SUFFIX = ".ndjson.gz"

LINE_SCHEMA = "source_file string, line_number bigint, content string"


def feed_of(source_file: Column) -> Column:
    """The ``<Feed>`` part of a ``.../Mimic<Feed>.ndjson.gz`` path; NULL for other names."""
    name = F.regexp_extract(source_file, _FEED_PATTERN, 1)
    return F.when(name != "", name)


def is_feed_file(source_file: Column, feed: Feed) -> Column:
    """True for lines of ``feed``'s export files, in any bulk folder."""
    return (source_file == F.lit(feed.file_name)) | source_file.endswith("/" + feed.file_name)


# --------------------------------------------------------------------------
# Reading
# --------------------------------------------------------------------------

def read_line_tables(spark: SparkSession, folder: str, tables: tuple[str, ...] | list[str] = LINE_TABLES) -> DataFrame:
    """Union of the Parquet line tables ``<folder>/<table>.parquet``."""
    frames = [
        spark.read.parquet(f"{folder}/{t}.parquet").select("source_file", "line_number", "content")
        for t in dict.fromkeys(tables)
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _matched_files(spark: SparkSession, path: str) -> list[str]:
    """File paths a path or glob names, via the Hadoop file system (metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    statuses = fs.globStatus(hpath)
    if statuses is None or len(statuses) == 0:
        raise FileNotFoundError(f"no export file matches {path!r}")
    files: list[str] = []
    for status in statuses:
        if status.isDirectory():
            iterator = fs.listFiles(status.getPath(), True)
            while iterator.hasNext():
                files.append(iterator.next().getPath().toString())
        else:
            files.append(status.getPath().toString())
    return files


def file_states(spark: SparkSession, folder: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and modification time of every file of the line tables in ``folder``."""
    jvm, states = spark.sparkContext._jvm, []
    for table in LINE_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            status = files.next()
            states.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(states))


def export_files(spark: SparkSession, path: str, skip_other_files: bool = False) -> list[str]:
    """The export files that a path names, as :func:`scan_ndjson_gz` reads and refuses them."""
    files = _matched_files(spark, path)
    wrong = [f for f in files if not f.endswith(_SUFFIX)]
    if wrong and not skip_other_files:
        raise ValueError(f"not an .ndjson.gz export file: {wrong[0]}")
    files = [f for f in files if f.endswith(_SUFFIX)]
    if not files:
        raise FileNotFoundError(f"no .ndjson.gz export file under {path!r}")
    return files


def scan_ndjson_gz(spark: SparkSession, path: str, skip_other_files: bool = False) -> DataFrame:
    """Read gzip NDJSON export files into ``(source_file, line_number, content)``.

    ``path`` is a file, a folder (read recursively) or a glob. A path that
    matches nothing raises :class:`FileNotFoundError`; a matched file whose
    name does not end in ``.ndjson.gz`` raises :class:`ValueError` unless
    ``skip_other_files`` is set. Lines that are not valid UTF-8 fail the job.

    Gzip is not splittable, so each file is read by one task. Line numbers are
    physical: the per-file offset of ``monotonically_increasing_id`` (which
    follows line order inside a task) is taken before blank lines are dropped.
    The per-file minimum is one row per file, so broadcasting it is bounded by
    the file count, not the data.
    """
    files = export_files(spark, path, skip_other_files)
    raw = (
        spark.read.format("text").load(files)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("value").alias("content"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    first = raw.groupBy("source_file").agg(F.min("_pos").alias("_first"))
    numbered = (
        raw.join(F.broadcast(first), "source_file")
        .select(
            "source_file",
            (F.col("_pos") - F.col("_first") + 1).alias("line_number"),
            F.when(F.is_valid_utf8("content"), F.col("content"))
            .otherwise(F.raise_error(F.concat(F.lit("invalid UTF-8 in "), F.col("source_file"))))
            .alias("content"),
        )
    )
    return numbered


# --------------------------------------------------------------------------
# Stripping and parsing
# --------------------------------------------------------------------------

def strip_text(col: Column) -> Column:
    """Trim Unicode whitespace (as Python's ``str.strip``) from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def strip_lines(lines: DataFrame) -> DataFrame:
    """Strip Unicode whitespace from each line and drop the blank ones.

    Line numbers stay physical, so blank lines leave gaps. A byte-order mark is
    not whitespace and is kept. A line from ``{`` to ``}`` has nothing to strip,
    which is found without searching its whole text.
    """
    content = F.col("content")
    stripped = F.when(content.startswith("{") & content.endswith("}"), content).otherwise(strip_text(content))
    return (
        lines.select("source_file", "line_number", stripped.alias("content"))
        .filter(F.col("content") != "")
    )


# The parse wraps a line as ``[<line>,"\u0000"]`` and requires exactly that
# two-item list back: text after the JSON value, or a second value, breaks the
# list, so a line must be exactly one JSON value, as a strict JSON reader
# demands. Repeated keys need spark.sql.variant.allowDuplicateKeys=true, under
# which the last value wins.
_SENTINEL = "\u0000"


def parse_json(content: Column) -> tuple[Column, Column]:
    """``(value, error)`` for a stripped line: the parsed JSON value as VARIANT
    and NULL, or NULL and ``invalid_json``/``not_object``."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), content, F.lit(',"\\u0000"]')))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    valid = (F.size(items) == 2) & (F.try_variant_get(F.get(items, 1), "$", "string") == F.lit(_SENTINEL))
    value = F.when(valid, F.get(items, 0))
    is_obj = F.try_variant_get(value, "$", "struct<>").isNotNull()
    error = (
        F.when(~F.coalesce(valid, F.lit(False)), F.lit("invalid_json"))
        .when(~F.coalesce(is_obj, F.lit(False)), F.lit("not_object"))
    )
    return F.when(error.isNull(), value), error


# DuckDB statement of scan_lines over the line tables registered as views:
# strip the same whitespace characters and drop blank lines.
_WS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
SCAN_LINES_SQL = " UNION ALL ".join(
    f"SELECT source_file, line_number, trim(content, {_WS_SQL}) AS content FROM {t} "
    f"WHERE trim(content, {_WS_SQL}) <> ''"
    for t in LINE_TABLES
)


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """One row per stripped line with the JSON error code, NULL for an object."""
    _, error = parse_json(F.col("content"))
    return lines.select("source_file", "line_number", error.alias("error"))
