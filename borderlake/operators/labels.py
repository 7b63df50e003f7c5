"""The code-label file as a lookup table, and lookups over it.

The file declares code lists as ``value NAME`` blocks of ``code = 'label'``
entries closed by ``;``.  ``parse_code_labels`` turns its lines into rows of
(list_name, code, label) with regular expressions evaluated by Spark; the
lookups then join those rows (a bounded table: one row per declared code) to
records with a broadcast hash join, so the large side is never shuffled and a
hot port or country does not skew any task.

The file is one document of fixed size, so its lines are joined back into one
text per file before parsing: comments and blocks span lines, and only the
whole text tells where they start and end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borderlake.functions.expressions import code_text
from borderlake.session import ensure_checkpoint_dir

# List names of the four declared code lists.
COUNTRY_LIST = "admcntyl"
PORT_LIST = "admprtl"
MODE_LIST = "admmodel"
STATE_LIST = "admaddrl"
# The catch-all state code for unlisted or missing addresses.
OTHER_STATE = "99"

# Label prefixes that mark a code as not valid, with the class they give.
CODE_CLASS_PREFIXES = (
    ("INVALID", "invalid"),
    ("Collapsed", "collapsed"),
    ("No Country Code", "unassigned"),
    ("No PORT Code", "unassigned"),
)

_COMMENT = r"(?s)/\*.*?\*/"
_BLOCK = r"(?is)\bvalue\s+\$?[A-Za-z_][A-Za-z0-9_]*[^;]*;"
_BLOCK_NAME = r"(?is)^value\s+\$?([A-Za-z_][A-Za-z0-9_]*)"
_ENTRY = r"('[^']*'|[^\s=';]+)\s*=\s*'((?:[^']|'')*)'"


def parse_code_labels(lines: DataFrame, file_col: str | None = None) -> DataFrame:
    """Rows (list_name, code, label) from code-label file lines (line_no, line).

    Comments are removed; each block yields one row per entry.  list_name is
    lower case without ``$``; code loses its quotes and surrounding blanks;
    label reads a doubled quote as one quote and is trimmed.  Carriage returns
    are dropped.  With ``file_col`` the lines of several files are parsed per
    file.
    """
    keys = [file_col] if file_col else []
    text = (
        lines.groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
        .select(
            *keys,
            F.array_join(
                F.transform("lines", lambda s: F.regexp_replace(s["line"], "\r", "")), "\n"
            ).alias("text"),
        )
    )
    uncommented = text.select(*keys, F.regexp_replace("text", _COMMENT, " ").alias("text"))
    blocks = uncommented.select(
        *keys, F.explode(F.regexp_extract_all("text", F.lit(_BLOCK), 0)).alias("block")
    )
    named = blocks.select(
        *keys,
        F.lower(F.regexp_extract("block", _BLOCK_NAME, 1)).alias("list_name"),
        F.regexp_replace("block", _BLOCK_NAME, "").alias("body"),
    )
    entries = named.select(
        *keys,
        "list_name",
        F.explode(
            F.arrays_zip(
                F.regexp_extract_all("body", F.lit(_ENTRY), 1).alias("code"),
                F.regexp_extract_all("body", F.lit(_ENTRY), 2).alias("label"),
            )
        ).alias("e"),
    )
    return entries.select(
        *keys,
        "list_name",
        F.trim(F.regexp_replace(F.col("e.code"), "'", "")).alias("code"),
        F.trim(F.regexp_replace(F.col("e.label"), "''", "'")).alias("label"),
    )


def label_list(labels: DataFrame, list_name: str) -> DataFrame:
    """(code, label) of one list; bounded by the file, so safe to broadcast."""
    return labels.where(F.col("list_name") == list_name).select("code", "label")


def code_class(label: str | Column) -> Column:
    """'invalid', 'collapsed', 'unassigned' or 'valid' from a label's prefix.

    Prefixes are matched ignoring case and leading blanks.
    """
    lab = F.upper(F.ltrim(F.col(label) if isinstance(label, str) else label))
    out = F
    for prefix, cls in CODE_CLASS_PREFIXES:
        out = out.when(lab.startswith(prefix.upper()), F.lit(cls))
    return out.otherwise(F.lit("valid"))


def classify_codes(labels: DataFrame) -> DataFrame:
    """Every entry with its code_class."""
    return labels.select("list_name", "code", "label", code_class("label").alias("code_class"))


def _lookup(
    df: DataFrame, code: Column, labels: DataFrame, list_name: str, label_as: str,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Left join ``df`` to one list on ``code``, adding the label as ``label_as``."""
    key = f"__code_{label_as}"
    lookup = label_list(labels, list_name).select(
        F.col("code").alias(key), F.col("label").alias(label_as), *(
            [v.alias(k) for k, v in (extra or {}).items()]
        )
    )
    return df.withColumn(key, code).join(F.broadcast(lookup), key, "left").drop(key)


def decode_country(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Origin and residence country names of admission records."""
    coded = df.select(
        "cicid",
        code_text("i94cit").alias("origin_code"),
        code_text("i94res").alias("residence_code"),
    )
    named = _lookup(coded, F.col("origin_code"), labels, COUNTRY_LIST, "origin_name")
    named = _lookup(named, F.col("residence_code"), labels, COUNTRY_LIST, "residence_name")
    return named.select("cicid", "origin_code", "origin_name", "residence_code", "residence_name")


def decode_port(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Port names; the code is trimmed before matching, case counts."""
    named = _lookup(df.select("cicid", "i94port"), F.trim("i94port"), labels, PORT_LIST, "port_name")
    return named.select("cicid", "i94port", "port_name")


def decode_mode(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Travel mode names; NULL and NaN stay NULL, distinct from 'not reported'."""
    named = _lookup(df.select("cicid", "i94mode"), code_text("i94mode"), labels, MODE_LIST, "mode_name")
    return named.select("cicid", "i94mode", "mode_name")


def decode_state(df: DataFrame, labels: DataFrame, fallback: str = OTHER_STATE) -> DataFrame:
    """Address state code and name; unlisted or missing codes fall into ``fallback``."""
    listed = label_list(labels, STATE_LIST).select(
        F.col("code").alias("__listed"), F.lit(True).alias("__is_listed")
    )
    base = df.select("cicid", "i94addr").join(
        F.broadcast(listed), F.col("i94addr") == F.col("__listed"), "left"
    )
    coded = base.select(
        "cicid", "i94addr",
        F.when(F.col("__is_listed"), F.col("i94addr")).otherwise(F.lit(fallback)).alias("state_code"),
    )
    named = _lookup(coded, F.col("state_code"), labels, STATE_LIST, "state_name")
    return named.select("cicid", "i94addr", "state_code", "state_name")


def resolve_collapsed_ports(labels: DataFrame) -> DataFrame:
    """Each retired port with the code and label of the port that absorbed it.

    The successor is the code in the first parentheses of the label, else the
    word after 'into'.  When a successor is itself retired the chain is
    followed one hop per step, until no successor is retired (or would lead
    back to the port itself).  The port list is bounded by the file; it and
    each step are checkpointed, so every step reads a few stored rows instead
    of re-parsing the file and replaying earlier steps.
    """
    ensure_checkpoint_dir(labels.sparkSession)
    ports = classify_codes(labels.where(F.col("list_name") == PORT_LIST)).checkpoint(eager=True)
    in_parens = F.regexp_extract("label", r"\(([^)]*)\)", 1)
    after_into = F.regexp_extract("label", r"(?i)\binto\s+([^\s,;()]+)", 1)
    retired = ports.where(F.col("code_class") == "collapsed").select(
        F.col("code").alias("port_code"),
        F.trim(F.when(in_parens != "", in_parens).otherwise(after_into)).alias("successor_code"),
    )
    nxt = retired.select(F.col("port_code").alias("n_code"), F.col("successor_code").alias("n_succ"))
    chain = retired
    # A chain without a loop is no longer than the list, so only a loop ends by this count.
    for _ in range(retired.count()):
        step = chain.join(F.broadcast(nxt), chain["successor_code"] == nxt["n_code"], "left")
        moves = F.col("n_succ").isNotNull() & (F.col("n_succ") != F.col("port_code"))
        stepped = step.select(
            "port_code",
            F.when(moves, F.col("n_succ")).otherwise(F.col("successor_code")).alias("successor_code"),
            moves.alias("moved"),
        ).checkpoint(eager=True)
        chain = stepped.select("port_code", "successor_code")
        if not stepped.where("moved").take(1):
            break
    status = ports.select(F.col("code").alias("s_code"), F.col("label").alias("successor_label"))
    named = chain.join(F.broadcast(status), chain["successor_code"] == status["s_code"], "left")
    return named.select("port_code", "successor_code", "successor_label")


def port_location(labels: DataFrame) -> DataFrame:
    """Each port label split into place and a state code listed in the state list.

    A label ending in ``, XX`` (optional blanks) where XX is a listed state
    gives the text before that last comma as place; otherwise the whole label
    is the place and the state is NULL.
    """
    ports = labels.where(F.col("list_name") == PORT_LIST)
    split = ports.select(
        F.col("code").alias("port_code"),
        F.col("label"),
        F.regexp_extract("label", r"^(.*),\s*([A-Za-z]{2})$", 1).alias("__place"),
        F.regexp_extract("label", r"^(.*),\s*([A-Za-z]{2})$", 2).alias("__state"),
    )
    states = label_list(labels, STATE_LIST).select(F.col("code").alias("__listed"))
    joined = split.join(F.broadcast(states), F.col("__state") == F.col("__listed"), "left")
    ok = F.col("__listed").isNotNull()
    return joined.select(
        "port_code",
        F.when(ok, F.trim("__place")).otherwise(F.col("label")).alias("place"),
        F.when(ok, F.col("__state")).alias("state_code"),
    )


# Kinds of sites that receive no travellers, and the order in which the others stand for their town.
CLOSED_SITES = ("closed", "heliport")
MAIN_SITES = ("large_airport", "medium_airport", "small_airport")


def _place_name(name: str) -> Column:
    return F.upper(F.regexp_replace(F.trim(name), " +", " "))


def match_ports_to_airports(ports: DataFrame, airports: DataFrame) -> DataFrame:
    """The airports of each port's town, by name and state, and the main one among them.

    ``ports`` comes from ``port_location``; those without a state are left out.  The main
    airport is the largest kind, then one with an IATA code, then the smallest ident.
    ``misleading_code`` marks ports whose code is the IATA code of an airport elsewhere, which
    a join on codes would name.  Airports are reduced before they meet the ports.
    """
    ports = ports.where("state_code IS NOT NULL").withColumn("town", _place_name("place"))
    serving = (F.col("iso_country") == "US") & ~F.col("type").isin(*CLOSED_SITES) & F.col("iso_region").startswith("US-")
    sites = airports.select(
        "ident", "name", "iata_code", _place_name("municipality").alias("town"), F.coalesce(serving, F.lit(False)).alias("serving"),
        F.substring("iso_region", 4, 100).alias("state"), F.coalesce(F.nullif(F.array_position(F.lit(list(MAIN_SITES)), F.col("type")), F.lit(0)), F.lit(9)).alias("kind"),
    )
    main = F.min(F.struct("kind", F.col("iata_code").isNull().alias("uncoded"), "ident", "name", "iata_code")).alias("main")
    towns = sites.where("serving").groupBy("town", "state").agg(F.count(F.lit(1)).alias("airports"), main)
    coded = sites.where("iata_code IS NOT NULL").select("iata_code", F.when(F.col("serving"), F.struct("town", "state")).alias("serves"))
    # One row per port whose code is an airport's; the label file bounds the number of ports.
    codes = ports.select("port_code", F.struct("town", F.col("state_code").alias("state")).alias("own"))
    elsewhere = (
        coded.join(F.broadcast(codes), F.col("iata_code") == F.col("port_code")).groupBy("port_code")
        .agg(F.max(~F.col("serves").eqNullSafe(F.col("own"))).alias("misleading_code"))
    )
    return (
        ports.join(towns.withColumnRenamed("state", "state_code"), ["town", "state_code"], "left").join(elsewhere, "port_code", "left")
        .select(
            "port_code", "place", "state_code", F.coalesce("airports", F.lit(0)).alias("airports"),
            F.col("main.ident").alias("airport_ident"), F.col("main.name").alias("airport_name"),
            F.col("main.iata_code").alias("airport_iata_code"), F.coalesce("misleading_code", F.lit(False)).alias("misleading_code"),
        )
    )


def code_validity_rates(admissions: DataFrame, labels: DataFrame) -> DataFrame:
    """Per coded admission column: total, missing, unlisted, not valid and valid counts.

    One scan of the records: each column is looked up in its list with a
    broadcast join, then one aggregate counts all five columns together.
    """
    classified = classify_codes(labels)
    specs = [
        ("i94cit", COUNTRY_LIST, code_text("i94cit")),
        ("i94res", COUNTRY_LIST, code_text("i94res")),
        ("i94port", PORT_LIST, F.trim("i94port")),
        ("i94mode", MODE_LIST, code_text("i94mode")),
        ("i94addr", STATE_LIST, F.col("i94addr")),
    ]
    df = admissions.select(*[c for c, _, _ in specs])
    for c, lst, key in specs:
        lookup = classified.where(F.col("list_name") == lst).select(
            F.col("code").alias(f"__k_{c}"), F.col("code_class").alias(f"__cls_{c}")
        )
        df = df.withColumn(f"__code_{c}", key).join(
            F.broadcast(lookup), F.col(f"__code_{c}") == F.col(f"__k_{c}"), "left"
        )
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c, _, _ in specs:
        code, cls = F.col(f"__code_{c}"), F.col(f"__cls_{c}")
        aggs += [
            F.count_if(code.isNull()).alias(f"{c}__missing"),
            F.count_if(code.isNotNull() & cls.isNull()).alias(f"{c}__unlisted"),
            F.count_if(cls.isNotNull() & (cls != "valid")).alias(f"{c}__not_valid"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__missing").alias("missing"),
            F.col(f"{c}__unlisted").alias("unlisted"),
            F.col(f"{c}__not_valid").alias("not_valid"),
        )
        for c, _, _ in specs
    ]
    long = wide.select("total_rows", F.inline(F.array(*rows)))
    return long.select(
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("missing").cast("bigint").alias("missing"),
        F.col("unlisted").cast("bigint").alias("unlisted"),
        F.col("not_valid").cast("bigint").alias("not_valid"),
        (F.col("total_rows") - F.col("missing") - F.col("unlisted") - F.col("not_valid"))
        .cast("bigint").alias("valid"),
    )
