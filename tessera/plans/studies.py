"""Clinical studies over the published tables of a load.

Like :mod:`tessera.plans.analytics`, each function takes a
:class:`~tessera.plans.warehouse.Load`, reads the repaired tables with repeated
rows kept, compares text exactly and treats NULL as a group of its own.

One long-stay patient may own a large part of all events. Work per patient is
therefore dealt by patient and stretch of time, never by patient alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.analytics import finite_number
from tessera.plans.mending import latest_rows
from tessera.plans.schema import TABLES
from tessera.plans.warehouse import Load
from tessera.sources.lines import FEED_BY_TABLE

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def instant(column: str) -> Column:
    """A text column as a timestamp, whatever the session's time zone.

    Reads ``YYYY-MM-DD`` (midnight) and ``YYYY-MM-DDThh:mm:ss``, with an optional
    fraction and offset; without an offset the time is UTC. Other text is NULL.
    """
    text = F.col(column)
    zoned = (
        F.when(text.rlike(rf"\A{_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(rf"\A{_DATE}{_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"\A{_DATE}{_TIME}{_OFFSET}\z"), text)
    )
    return zoned.try_cast("timestamp")


# The column that dates the rows of each table with a patient.
EVENT_TIMES = {
    "encounter": "start_date",
    "encounter_ed": "start_date",
    "encounter_icu": "start_date",
    "medication_request": "authored_on",
    "specimen": "collected_at",
    "procedure": "performed_at",
    "procedure_ed": "performed_at",
    "procedure_icu": "performed_start",
    "observation_labevents": "effective_at",
    "observation_micro_test": "effective_at",
    "observation_micro_org": "effective_at",
    "observation_micro_susc": "effective_at",
    "observation_chartevents": "effective_at",
    "observation_datetimeevents": "effective_at",
    "observation_outputevents": "effective_at",
    "observation_ed": "effective_at",
    "observation_vital_signs_ed": "effective_at",
    "medication_administration": "effective_at",
    "medication_administration_icu": "effective_at",
    "medication_dispense_ed": "when_handed_over",
    "medication_statement_ed": "date_asserted",
}


def patient_timeline(load: Load) -> DataFrame:
    """Every dated event of each patient, numbered by time; equal instants share a position.

    Events are ranked within a patient's day. The events of earlier days are
    added from counts per day, of which even a long-stay patient has few.
    """
    load.prepare_tables(list(EVENT_TIMES))
    events = reduce(DataFrame.unionAll, [
        load.table(table).select("patient_id", instant(time).alias("event_at"), F.lit(table).alias("table_name"),
                                 F.col("id").alias("event_id"))
        for table, time in EVENT_TIMES.items()
    ]).filter("patient_id IS NOT NULL AND event_at IS NOT NULL")
    events = events.withColumn("day", F.floor(F.unix_seconds("event_at") / 86400))
    before = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("patient_id", "day").agg(F.count(F.lit(1)).alias("n")).select(
        "patient_id", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.rank().over(Window.partitionBy("patient_id", "day").orderBy("event_at"))
    return events.withColumn("within", within).join(days, ["patient_id", "day"]).select(
        "patient_id", (F.col("earlier") + F.col("within")).alias("position"), "event_at", "table_name", "event_id")


def icu_first_day_measurements(load: Load) -> DataFrame:
    """Per ICU stay, item and unit: the numeric values charted in the stay's first 24 hours.

    Stays and charted values meet by patient and calendar day, in a merge join, so
    that the stays do not pass through the driver. Several rows of one stay are
    gathered first, so a value counts once for it.
    """
    load.prepare_tables(["encounter_icu", "observation_chartevents"])
    day = F.expr("INTERVAL 24 HOURS")
    stays = load.table("encounter_icu").select(
        F.col("id").alias("encounter_icu_id"), "patient_id", instant("start_date").alias("start"),
        instant("end_date").alias("end"),
    ).filter("patient_id IS NOT NULL AND start IS NOT NULL")
    first_day = F.floor(F.unix_seconds("start") / 86400)
    stays = stays.select("*", F.explode(F.array(first_day, first_day + 1)).alias("day")).groupBy(
        "encounter_icu_id", "patient_id", "day").agg(F.collect_set(F.struct("start", "end")).alias("periods"))
    values = load.table("observation_chartevents").select(
        "patient_id", "observation_code", "value_unit", instant("effective_at").alias("at"),
        finite_number("value").alias("x"),
    ).filter("at IS NOT NULL AND x IS NOT NULL").withColumn("day", F.floor(F.unix_seconds("at") / 86400))
    inside = F.exists("periods", lambda p: (F.col("at") >= p["start"]) & (F.col("at") < p["start"] + day)
                      & (p["end"].isNull() | (F.col("at") <= p["end"])))
    return values.join(stays.hint("merge"), ["patient_id", "day"]).filter(inside).groupBy(
        "encounter_icu_id", "observation_code", "value_unit").agg(
        F.count(F.lit(1)).alias("measurements"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
        F.avg("x").alias("mean_value"),
    )


def icu_hourly_series(load: Load) -> DataFrame:
    """Per ICU stay, item and unit: the mean charted number of every hour, from the first one to the stay's end.

    Of several versions of a stay the last counts. Stays and values meet by
    patient and calendar day. An hour without a number repeats the value before it.
    """
    load.prepare_tables(["encounter_icu", "observation_chartevents"])
    stays = latest_rows(load.flat(FEED_BY_TABLE["encounter_icu"]), "encounter_icu", []).select(
        F.col("id").alias("encounter_icu_id"), "patient_id", F.unix_micros(instant("start_date")).alias("start"),
        F.unix_micros(instant("end_date")).alias("end")).filter("patient_id IS NOT NULL AND end > start")
    stays = stays.select("*", F.expr(f"(end - start - 1) div {HOUR}").alias("last_hour"), F.explode(F.sequence(
        F.floor(F.col("start") / (24 * HOUR)), F.floor((F.col("end") - 1) / (24 * HOUR)))).alias("day"))
    values = load.table("observation_chartevents").select(
        "patient_id", "observation_code", "value_unit", F.unix_micros(instant("effective_at")).alias("at"),
        finite_number("value").alias("x")).filter("at IS NOT NULL AND x IS NOT NULL")
    hours = values.withColumn("day", F.floor(F.col("at") / (24 * HOUR))).join(stays, ["patient_id", "day"]).filter(
        "at >= start AND at < end").groupBy(
        "encounter_icu_id", "observation_code", "value_unit", "last_hour", F.expr(f"(at - start) div {HOUR}").alias("first")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("value"))
    series = Window.partitionBy("encounter_icu_id", "observation_code", "value_unit").orderBy("first")
    until = F.coalesce(F.lead("first").over(series) - 1, F.col("last_hour"))
    return hours.withColumn("until", until).select("*", F.explode(F.sequence("first", "until")).alias("hour")).select(
        "encounter_icu_id", "observation_code", "value_unit", F.col("hour").cast("int").alias("hour"),
        F.when(F.col("hour") == F.col("first"), F.col("n")).otherwise(0).alias("measurements"), "value")


HOUR = 3600 * 1_000_000  # in microseconds
MONTH = 30 * 24 * HOUR  # 30 days


def readmissions_within_30_days(load: Load) -> DataFrame:
    """Per discharge disposition: discharges, and those followed by another encounter within 30 days.

    Starts and discharges of a patient are walked from the latest to the
    earliest, in stretches of 30 days that also hold the starts of the next one.
    Each discharge takes the nearest start behind it; if that is a later version
    of the same encounter, it takes the nearest one of another.
    """
    load.prepare_tables(["encounter"])
    rows = load.table("encounter").select(
        "patient_id", "id", "discharge_disposition_code", F.unix_micros(instant("start_date")).alias("start"),
        F.unix_micros(instant("end_date")).alias("end"),
    ).filter("patient_id IS NOT NULL")
    month = F.floor(F.col("at") / MONTH)
    starts = rows.select("patient_id", "id", F.lit(None).cast("string").alias("code"), F.col("start").alias("at"),
                         F.lit(True).alias("is_start")).filter("at IS NOT NULL").distinct()
    starts = starts.select("*", F.explode(F.array(month - 1, month)).alias("month"))
    ends = rows.select("patient_id", "id", F.col("discharge_disposition_code").alias("code"), F.col("end").alias("at"),
                       F.lit(False).alias("is_start")).filter("at IS NOT NULL").withColumn("month", month)
    # Discharges come first among equal times: a start must be later.
    later = Window.partitionBy("patient_id", "month").orderBy(F.desc("at"), "is_start").rowsBetween(
        Window.unboundedPreceding, -1)
    walked = starts.unionByName(ends).withColumn(
        "next", F.last(F.when(F.col("is_start"), F.struct("at", "id")), ignorenulls=True).over(later))
    another = F.when(F.col("is_start") & (F.col("next.id") != F.col("id")), F.col("next.at"))
    walked = walked.withColumn("another", another).withColumn(
        "another", F.last("another", ignorenulls=True).over(later))
    wait = F.when(F.col("next.id") != F.col("id"), F.col("next.at")).otherwise(F.col("another")) - F.col("at")
    return walked.filter(~F.col("is_start")).select("code", F.when(wait <= MONTH, wait / 86400e6).alias("days")).groupBy(
        F.col("code").alias("discharge_disposition_code")).agg(
        F.count(F.lit(1)).alias("discharges"),
        F.count("days").alias("readmitted"),
        F.avg("days").alias("mean_days"),
    )


def medication_eras(load: Load) -> DataFrame:
    """Per patient and drug, the periods of treatment: orders and administrations at most 30 days apart.

    Exposures that start in the same 30 days always belong together, so they are
    first gathered to one row; only these few rows are then put in order.
    """
    load.prepare_tables(["medication_request", "medication", "medication_administration", "medication_administration_icu"])
    codes = load.table("medication").select(F.col("id").alias("medication_id"), F.col("code").alias("medication_code")).distinct()
    start, end = F.unix_micros(instant("validity_start")), F.unix_micros(instant("validity_end"))
    exposures = load.table("medication_request").join(codes, "medication_id").select(
        "patient_id", "medication_code", start.alias("start"), F.greatest(start, end).alias("end"))
    for table in ("medication_administration", "medication_administration_icu"):
        at = F.unix_micros(instant("effective_at"))
        exposures = exposures.unionAll(load.table(table).select("patient_id", "medication_code", at.alias("start"), at.alias("end")))
    months = exposures.filter("patient_id IS NOT NULL AND medication_code IS NOT NULL AND start IS NOT NULL").groupBy(
        "patient_id", "medication_code", F.floor(F.col("start") / MONTH).alias("month")).agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("patient_id", "medication_code").orderBy("month")
    latest_end = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") - latest_end > MONTH, F.lit(False)).cast("int")
    eras = months.withColumn("opens", opens).withColumn("era", F.sum("opens").over(in_order))
    return eras.groupBy("patient_id", "medication_code", "era").agg(
        F.timestamp_micros(F.min("start")).alias("start_at"), F.timestamp_micros(F.max("end")).alias("end_at"),
        F.sum("n").alias("exposures")).drop("era")


def code_catalog(load: Load) -> DataFrame:
    """Every code of every code column, with its usual display text and how many rows have it.

    Equal codes with equal text are counted on each task before the shuffle. Of
    equally frequent texts the smallest is taken.
    """
    columns = {t.name: [c for c in t.column_names if c == "code" or c.endswith("_code")] for t in TABLES}
    columns = {t: codes for t, codes in columns.items() if codes}
    load.prepare_tables(list(columns))

    def pairs(table: str) -> DataFrame:
        rows = load.table(table)
        displays = {c: [d for d in (f"{c}_display", f"{c.removesuffix('_code')}_display") if d in rows.columns] for c in columns[table]}
        return rows.select(F.inline(F.array(*(
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("code"),
                     (F.col(displays[c][0]) if displays[c] else F.lit(None).cast("string")).alias("display"))
            for c in columns[table])))).filter("code IS NOT NULL")

    key = ["table_name", "column_name", "code"]
    counts = reduce(DataFrame.unionAll, map(pairs, columns)).groupBy(*key, "display").agg(F.count(F.lit(1)).alias("n"))
    usual = F.min(F.when(F.col("display").isNotNull(), F.struct(-F.col("n"), "display")))["display"]
    return counts.groupBy(*key).agg(
        usual.alias("display"), F.count("display").alias("displays"), F.sum("n").alias("rows"))


def antibiogram(load: Load) -> DataFrame:
    """Per organism and antibiotic: results, patients and how many were susceptible, intermediate or resistant."""
    load.prepare_tables(["observation_micro_org", "observation_micro_susc"])
    organisms = load.table("observation_micro_org").select(F.col("id").alias("organism_id"), "organism_code").distinct()
    results = load.table("observation_micro_susc").select(
        F.col("derived_from_observation_micro_org_id").alias("organism_id"), "antibiotic_code", "interpretation_code",
        "patient_id")
    counts = results.join(organisms, "organism_id").groupBy("organism_code", "antibiotic_code").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("patient_id").alias("patients"),
        *[F.count_if(F.coalesce(F.col("interpretation_code") == code, F.lit(False))).alias(name)
          for code, name in (("S", "susceptible"), ("I", "intermediate"), ("R", "resistant"))],
    )
    judged = F.col("susceptible") + F.col("intermediate") + F.col("resistant")
    return counts.withColumn("susceptible_share", F.when(judged > 0, F.col("susceptible") / judged))
