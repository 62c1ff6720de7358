"""Health diary: parse landed poll answers, route, merge refetches, type fields.

Landed rows carry the answers of one poll entry as a JSON object of text.
An entry (``poll_name, poll_id, user_id``) may be fetched several times;
each field takes its value from the latest fetch that contains it, so a
later fetch that omits a field does not erase it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.parsing import exact_flag, lenient_timestamp, strict_int, time_of_day, token_bool

# Declared answer fields of each poll, in the order the polls define them.
HEADACHE_FIELDS = [
    "drug_dose", "drug_helped", "comment", "end_time", "drug_used", "start_time", "drug_type", "headache_type",
]
POLL_FIELDS: dict[str, list[str]] = {
    "headache_log": HEADACHE_FIELDS,
    "headache_log_ext": HEADACHE_FIELDS + ["preiod_day", "period"],
    "morning_log": [
        "fatigue", "slept_enough", "midnight_woke_up", "cramping", "awaken_by", "sleep_end_time", "sleep_start_time",
    ],
    "pill_log": ["drug_type", "drug_dose", "drug_purpose"],
}
ALL_FIELDS: list[str] = list(dict.fromkeys(f for fs in POLL_FIELDS.values() for f in fs))
ENTRY_KEYS = ["poll_name", "poll_id", "user_id"]


def parse_answers(landed: DataFrame) -> DataFrame:
    """Adds ``amap``: the answers JSON as ``map<string,string>`` (JSON null kept as NULL)."""
    return landed.withColumn("amap", F.from_json("answers", "map<string,string>"))


def _declared_map() -> F.Column:
    """Each poll's field names, sorted, as merged answers list them."""
    return F.create_map(*[x for p, fs in POLL_FIELDS.items() for x in (F.lit(p), F.array(*[F.lit(f) for f in sorted(fs)]))])


def with_declared(parsed: DataFrame) -> DataFrame:
    """Adds ``declared`` (the poll's field list, NULL for unknown polls) and
    ``unknown_keys`` (sorted keys present but not declared)."""
    declared = F.element_at(_declared_map(), F.col("poll_name"))
    keys = F.coalesce(F.map_keys("amap"), F.array().cast("array<string>"))
    return parsed.withColumn("declared", declared).withColumn(
        "unknown_keys", F.array_sort(F.array_except(keys, F.coalesce(declared, F.array().cast("array<string>"))))
    )


def widen(landed: DataFrame) -> DataFrame:
    """One text column per declared field of any poll, plus ``unknown_keys``."""
    p = with_declared(parse_answers(landed))
    return p.select(
        "poll_name",
        "poll_id",
        "user_id",
        "fetched_at",
        *[F.col("amap").getItem(f).alias(f) for f in ALL_FIELDS],
        "unknown_keys",
    )


def route(landed: DataFrame) -> DataFrame:
    """Target table of each landed row: its poll name when known, else NULL."""
    return landed.select(
        "poll_id",
        "user_id",
        "fetched_at",
        F.when(F.col("poll_name").isin(list(POLL_FIELDS)), F.col("poll_name")).alias("target"),
    )


def merge_fetches(landed: DataFrame) -> DataFrame:
    """One row per entry: latest poll time, each declared field from its latest fetch.

    Columns: ``poll_name, poll_id, user_id, poll_ts, answers, fetched_at``,
    the fetch time of each answer in ``answered_at``, and all ``fetches``.
    """
    known = parse_answers(landed.where(F.col("poll_name").isin(list(POLL_FIELDS)))).select(
        *ENTRY_KEYS, lenient_timestamp("poll_ts").alias("poll_ts"), F.col("amap").alias("answers"), "fetched_at"
    )
    return _merged(known, lambda field: F.col("fetched_at"), F.sort_array(F.collect_set("fetched_at")))


def _merged(rows: DataFrame, answered_at: Callable[[F.Column], F.Column], fetches: F.Column) -> DataFrame:
    """Entries with ``poll_ts`` from their latest row, and each declared field from the latest row that has it.

    ``answered_at`` gives the fetch time of a row's field. All fields of an
    entry are reduced side by side by one partial aggregate: a landed row is
    shuffled once at most, not once per field, and an entry with many
    refetches never needs its rows in one place.
    """
    declared = F.element_at(_declared_map(), F.col("poll_name"))
    # Of a key that an answer repeats, the last value counts.
    names, values = F.reverse(F.map_keys("answers")), F.reverse(F.map_values("answers"))

    def dated(field: F.Column) -> F.Column:
        place = F.array_position(names, field).cast("int")
        return F.when(place > 0, F.struct(answered_at(field).alias("at"), F.get(values, place - 1).alias("value")))

    slots = range(max(map(len, POLL_FIELDS.values())))
    latest = rows.withColumn("_fields", F.transform(declared, dated)).groupBy(*ENTRY_KEYS).agg(
        F.max_by("poll_ts", "fetched_at").alias("poll_ts"),
        F.max("fetched_at").alias("fetched_at"),
        fetches.alias("fetches"),
        *[F.max(F.get("_fields", F.lit(i))).alias(f"_{i}") for i in slots],
    )
    found = F.array(*[
        F.when(F.col(f"_{i}").isNotNull(), F.struct(F.get(declared, F.lit(i)).alias("field"), f"_{i}.value", f"_{i}.at")) for i in slots
    ])
    return latest.withColumn("_found", F.filter(found, lambda x: x.isNotNull())).select(
        *ENTRY_KEYS,
        "poll_ts",
        F.map_from_arrays("_found.field", "_found.value").alias("answers"),
        "fetched_at",
        F.map_from_arrays("_found.field", "_found.at").alias("answered_at"),
        "fetches",
    )


def _a(field: str) -> F.Column:
    return F.col("answers").getItem(field)


def stage_headache(entries: DataFrame, extended: bool = False) -> DataFrame:
    """Typed headache entries; the extended form adds ``period_day`` and ``period``."""
    poll = "headache_log_ext" if extended else "headache_log"
    cols = [
        "poll_id",
        "user_id",
        "poll_ts",
        strict_int(_a("drug_dose")).alias("drug_dose"),
        exact_flag(_a("drug_helped"), "Yes").alias("drug_helped"),
        _a("comment").alias("comment"),
        lenient_timestamp(_a("end_time")).alias("end_time"),
        exact_flag(_a("drug_used"), "yes").alias("drug_used"),
        lenient_timestamp(_a("start_time")).alias("start_time"),
    ]
    if extended:
        cols += [strict_int(_a("preiod_day")).alias("period_day"), token_bool(_a("period")).alias("period")]
    cols += [_a("drug_type").alias("drug_type"), _a("headache_type").alias("headache_type")]
    return entries.where(F.col("poll_name") == poll).select(*cols)


def stage_morning(entries: DataFrame) -> DataFrame:
    """Typed morning sleep entries."""
    return entries.where(F.col("poll_name") == "morning_log").select(
        "poll_id",
        "user_id",
        "poll_ts",
        strict_int(_a("fatigue")).alias("fatigue"),
        strict_int(_a("slept_enough")).alias("slept_enough"),
        token_bool(_a("midnight_woke_up")).alias("midnight_woke_up"),
        strict_int(_a("cramping")).alias("cramping"),
        strict_int(_a("awaken_by")).alias("awaken_by"),
        lenient_timestamp(_a("sleep_end_time")).alias("sleep_end_time"),
        time_of_day(_a("sleep_start_time")).alias("sleep_start_time"),
    )


def stage_pill(entries: DataFrame) -> DataFrame:
    """Typed pill intake entries."""
    return entries.where(F.col("poll_name") == "pill_log").select(
        "poll_id",
        "user_id",
        "poll_ts",
        _a("drug_type").alias("drug_type"),
        strict_int(_a("drug_dose")).alias("drug_dose"),
        _a("drug_purpose").alias("drug_purpose"),
    )


# Typed fields whose text can fail to parse, per poll: (answer key, parser).
_TYPED: dict[str, list[tuple[str, object]]] = {
    "headache_log": [("drug_dose", strict_int), ("end_time", lenient_timestamp), ("start_time", lenient_timestamp)],
    "morning_log": [
        ("fatigue", strict_int),
        ("slept_enough", strict_int),
        ("midnight_woke_up", token_bool),
        ("cramping", strict_int),
        ("awaken_by", strict_int),
        ("sleep_end_time", lenient_timestamp),
        ("sleep_start_time", time_of_day),
    ],
    "pill_log": [("drug_dose", strict_int)],
}
_TYPED["headache_log_ext"] = _TYPED["headache_log"] + [("preiod_day", strict_int), ("period", token_bool)]


def parse_rejects(entries: DataFrame) -> DataFrame:
    """Answers whose text is present but unreadable as the field's type."""
    out = None
    for poll, specs in _TYPED.items():
        rows = entries.where(F.col("poll_name") == poll).select(
            *ENTRY_KEYS,
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(field).alias("field"),
                            _a(field).alias("value"),
                            (_a(field).isNotNull() & parser(_a(field)).isNull()).alias("bad"),
                        )
                        for field, parser in specs
                    ]
                )
            ).alias("f"),
        )
        part = rows.where(F.col("f.bad")).select(*ENTRY_KEYS, F.col("f.field").alias("field"), F.col("f.value").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def watermarks(entries: DataFrame) -> DataFrame:
    """Per poll and user: newest stored poll time and number of entries."""
    return entries.groupBy("poll_name", "user_id").agg(
        F.max("poll_ts").alias("newest_poll_ts"), F.count("*").alias("entries")
    )


def since_watermark(landed: DataFrame, marks: DataFrame) -> DataFrame:
    """Landed rows at or after their poll and user's newest stored poll time.

    Users without stored entries load everything.
    """
    m = marks.select("poll_name", "user_id", "newest_poll_ts")
    return (
        landed.join(m, ["poll_name", "user_id"], "left")
        .where(F.col("newest_poll_ts").isNull() | (lenient_timestamp("poll_ts") >= F.col("newest_poll_ts")))
        .drop("newest_poll_ts")
    )


def not_merged(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed rows that no stored entry holds yet, however late they arrive."""
    merged = stored.select(*ENTRY_KEYS, F.explode("fetches").alias("fetched_at"))
    return landed.join(merged, [*ENTRY_KEYS, "fetched_at"], "left_anti").select(*landed.columns)


def merge_into(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Partial upsert of merged entries: fields a newer payload omits keep their value.

    Both sides have the columns of ``merge_fetches``. Every field is taken
    from the latest fetch that has it, and ``poll_ts`` from the latest fetch,
    in whatever order the fetches arrive.
    """
    both = stored.unionByName(incoming)
    fetches = F.sort_array(F.array_distinct(F.flatten(F.collect_list("fetches"))))
    return _merged(both, lambda field: F.col("answered_at")[field], fetches)
