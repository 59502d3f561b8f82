"""Profiles and summaries of the comment table.

Column profiling unpivots the table into (col_name, value) pairs per type
family, counts each distinct value once (partial counts are combined
map-side, so a value held by a third of the rows is still one row per
partition in the shuffle) and reduces the value counts per column. Texts are
counted by their digests and stay where they are. The
other summaries are single aggregates with conditional expressions,
unpivoted afterwards; none replicates rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from toxlens.functions import labels as lb
from toxlens.functions.text import comment_length
from toxlens.operators.components import stored
from toxlens.operators.quantiles import exact_quantiles
from toxlens.sources.tables import IDENTITY_COLUMNS, comments, distinct_comments

GEO_WORDS = ["city", "state", "county", "country", "zip", "zipcode", "latitude", "longitude"]
ROLE_OVERRIDES = {
    "toxicity_annotator_count": "numeric", "identity_annotator_count": "numeric",
    "identity_attack": "numeric", "severe_toxicity": "numeric", "other_race_or_ethnicity": "numeric",
    "rating": "multi", "comment_text": "multi", "created_date": "multi",
}
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def double_text(c: Column) -> Column:
    """A double as its shortest round-trip text, in positional notation from
    1e-4 up to 1e16 and in e-notation (e-05, e+16) outside."""
    java = c.cast("string")
    plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,20)").cast("string"), "0+$", ""), r"\.$", ".0")
    mantissa = F.regexp_replace(F.regexp_extract(java, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    exponent = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).cast("int")
    sci = F.concat(mantissa, F.lit("e"), F.when(exponent < 0, "-").otherwise("+"),
                   F.lpad(F.abs(exponent).cast("string"), 2, "0"))
    absval = F.abs(c)
    return (F.when(c.isNull(), F.lit(None))
            .when(~java.contains("E"), java)
            .when((absval >= 1e-4) & (absval < 1e16), plain)
            .otherwise(sci))


def _value_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    return c.cast("string")


# Characters of a text that travel with its digest to settle ties between equally frequent texts.
PREFIX = 16
# Most digests of tied texts that are looked up by broadcast.
BROADCAST_DIGESTS = 100_000


def number_stats(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Counts, distinct values and the most common value, as text, of the numeric columns."""
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("col_name"), F.col(f.name).cast("double").alias("v"), _value_text(F.col(f.name), f.dataType).alias("txt"))
        for f in fields])))
    counts = pairs.groupBy("col_name", "v", "txt").agg(F.count(F.lit(1)).alias("cnt"))
    order = F.when(F.col("v").isNotNull(), F.struct((-F.col("cnt")).alias("c"), F.col("v").alias("v")))
    return counts.groupBy("col_name").agg(*_value_counts(F.col("v").isNotNull()), F.min_by("txt", order).alias("most_common"),
                                          (-F.min(order)["c"]).alias("_top"))


def _value_counts(present: Column) -> list[Column]:
    return [F.sum(F.when(present, F.col("cnt")).otherwise(0)).cast("bigint").alias("num_values"),
            F.sum(F.when(~present, F.col("cnt")).otherwise(0)).cast("bigint").alias("num_nulls"),
            F.count(F.lit(1)).cast("bigint").alias("unique_values")]


def text_stats(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """The same for the other columns, without moving their texts.

    Values are counted by a 128-bit digest. A few leading characters narrow the
    most frequent ones down to those that may be the smallest, and only these
    are looked up again in the table.
    """
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("col_name"), F.col(f.name).cast("string").alias("v")) for f in fields])))
    digest = F.unhex(F.md5("v")).alias("digest")
    counts = stored(pairs.select("col_name", digest, F.substring("v", 1, PREFIX).alias("prefix"))
                    .groupBy("col_name", "digest", "prefix").agg(F.count(F.lit(1)).alias("cnt")), "value_digests")
    order = F.when(F.col("digest").isNotNull(), F.struct((-F.col("cnt")).alias("c"), F.col("prefix").alias("p")))
    stats = counts.groupBy("col_name").agg(*_value_counts(F.col("digest").isNotNull()), F.min(order).alias("best")).cache()
    tied = stored(counts.join(stats.select("col_name", "best"), "col_name").where(order == F.col("best")).select("col_name", "digest"), "tied_digests")
    few = tied.count() <= BROADCAST_DIGESTS
    winners = pairs.select("col_name", "v", digest).join(F.broadcast(tied) if few else tied, ["col_name", "digest"])
    winners = winners.groupBy("col_name").agg(F.min("v").alias("most_common"))
    return stats.join(winners, "col_name", "left").select("col_name", "num_values", "num_nulls", "unique_values", "most_common",
                                                          (-F.col("best.c")).alias("_top"))


def profile_columns(spark: SparkSession, data_dir: str, df: DataFrame | None = None) -> DataFrame:
    """One row per column: type, non-null and null counts, distinct values
    (null counted once), the most common value and its share in percent."""
    df = df if df is not None else comments(spark, data_dir)
    numbers = [f for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    texts = [f for f in df.schema.fields if f not in numbers]
    parts = [make(df, fields) for make, fields in ((number_stats, numbers), (text_stats, texts)) if fields]
    stats = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    types = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in df.schema.fields], "col_name string, data_type string")
    return F.broadcast(types).join(stats, "col_name").select(
        "col_name", "data_type", "num_values", "num_nulls", "unique_values", "most_common",
        F.when(F.col("num_values") > 0, F.col("_top") / F.col("num_values") * 100).alias("prevalence"))


def role_of(name: Column, data_type: Column, unique_values: Column) -> Column:
    """First matching rule: geo name, ID name, datetime type, binary, numeric
    type, multi (at most 6 values), else tops. Names match as substrings."""
    geo = None
    for w in GEO_WORDS:
        geo = name.contains(w) if geo is None else geo | name.contains(w)
    numeric = data_type.isin("tinyint", "smallint", "int", "bigint", "float", "double") | data_type.startswith("decimal")
    return (F.when(geo, "geo")
            .when(name.contains("id") | name.contains("ID"), "ID")
            .when(data_type.isin("timestamp", "date", "timestamp_ntz"), "datetime")
            .when(unique_values.isin(1, 2), "binary")
            .when(numeric, "numeric")
            .when(unique_values <= 6, "multi")
            .otherwise("tops"))


def with_roles(profile: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    inferred = role_of(F.col("col_name"), F.col("data_type"), F.col("unique_values"))
    if overrides:
        mapping = F.create_map(*[x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))])
        inferred = F.coalesce(mapping[F.col("col_name")], inferred)
    return profile.withColumn("col_type", inferred)


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's role from its name, type and distinct count."""
    return with_roles(profile_columns(spark, data_dir)).select("col_name", "col_type")


def override_column_roles(spark: SparkSession, data_dir: str, overrides: dict[str, str] | None = None) -> DataFrame:
    """Inferred roles with named columns moved; overrides of absent columns do nothing."""
    return with_roles(profile_columns(spark, data_dir), overrides or ROLE_OVERRIDES).select("col_name", "col_type")


def profile_comment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration job: profile every column and assign roles with overrides."""
    return with_roles(profile_columns(spark, data_dir), ROLE_OVERRIDES).select(
        "col_name", "data_type", "col_type", "num_values", "num_nulls", "unique_values", "most_common", "prevalence")


def approx_profile_columns(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact value and null counts with HyperLogLog++ distinct counts.

    One pass and one row of aggregation state per task, whatever the data
    size; ``rsd`` 0.01 keeps every column well within 5% relative error.
    A null counts as one more value when present, as in the exact profile.
    """
    df = comments(spark, data_dir)
    names = df.columns
    aggs = []
    for c in names:
        aggs += [F.count(c).alias(f"{c}__v"), F.count_if(F.col(c).isNull()).alias(f"{c}__n"),
                 F.approx_count_distinct(c, rsd).alias(f"{c}__d")]
    wide = df.agg(*aggs)
    rows = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("col_name"), F.col(f"{c}__v").cast("bigint").alias("num_values"),
                 F.col(f"{c}__n").cast("bigint").alias("num_nulls"),
                 (F.col(f"{c}__d") + F.when(F.col(f"{c}__n") > 0, 1).otherwise(0)).cast("bigint")
                 .alias("unique_values"))
        for c in names])).alias("r"))
    return rows.select("r.*")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share and odds of each label value (rows with a score only)."""
    counts = (distinct_comments(spark, data_dir).where(F.col("target").isNotNull())
              .groupBy(lb.binary_label("target").alias("label")).agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy())
    other = total - F.col("rows")
    return counts.select("label", F.col("rows").cast("bigint"), (F.col("rows") / total).alias("share"),
                         F.when(other > 0, F.col("rows") / other).alias("odds"))


def distinct_values(spark: SparkSession, data_dir: str, column: str = "target", digits: int = 3) -> DataFrame:
    """Distinct raw values first, then rounded half up; n_raw counts the raw
    values behind each rounded one."""
    raw = comments(spark, data_dir).select(column).where(F.col(column).isNotNull()).distinct()
    return raw.groupBy(F.round(column, digits).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("n_raw"))


REACTIONS = ["funny", "likes", "disagree"]


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean target of reaction and identity cohorts, in one pass."""
    df = distinct_comments(spark, data_dir)
    cohorts = [(c, F.col(c) > 0) for c in REACTIONS] + [(c, F.col(c) > 0.5) for c in IDENTITY_COLUMNS]
    aggs = []
    for name, cond in cohorts:
        aggs += [F.count_if(cond).alias(f"{name}__rows"), F.avg(F.when(cond, F.col("target"))).alias(f"{name}__mean")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("cohort"), F.col(f"{n}__rows").cast("bigint").alias("rows"),
                 F.col(f"{n}__mean").alias("mean_target")) for n, _ in cohorts])).alias("r")).select("r.*")


THRESHOLDS = [10, 1000, 2000]


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows above each annotator-count threshold, and all rows (null threshold)."""
    df = comments(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("all")]
    for t in THRESHOLDS:
        aggs += [F.count_if(F.col("toxicity_annotator_count") > t).alias(f"t{t}"),
                 F.count_if(F.col("identity_annotator_count") > t).alias(f"i{t}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(t).cast("bigint").alias("threshold"), F.col(f"t{t}").cast("bigint").alias("toxicity_rows"),
                     F.col(f"i{t}").cast("bigint").alias("identity_rows")) for t in THRESHOLDS]
    rows.append(F.struct(F.lit(None).cast("bigint").alias("threshold"), F.col("all").cast("bigint").alias("toxicity_rows"),
                         F.col("all").cast("bigint").alias("identity_rows")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


DESCRIBE_COLUMNS = ["target", "comment_length", "funny", "likes", "toxicity_annotator_count"]


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per
    column, overall and per label."""
    df = (comments(spark, data_dir)
          .select("id", lb.binary_label("target").cast("string").alias("grp"),
                  comment_length("comment_text").alias("comment_length"),
                  *[c for c in DESCRIBE_COLUMNS if c != "comment_length"])
          .dropDuplicates(["id"]))

    def stats(c: str):
        v = F.col(c).cast("double")
        return F.struct(F.lit(c).alias("col_name"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                        F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))
    wide = [F.array(*[stats(c) for c in DESCRIBE_COLUMNS]).alias("r")]
    described = (df.groupBy("grp").agg(*wide).unionByName(df.agg(*wide).withColumn("grp", F.lit("all")))
                 .select("grp", F.inline("r")))
    quartiles = exact_quantiles(df, "grp", DESCRIBE_COLUMNS, [0.25, 0.5, 0.75], overall="all")
    return described.join(quartiles, ["grp", "col_name"], "left").select(
        "col_name", "grp", "count", "mean", "std", "min",
        *[F.col("quantiles")[i].alias(p) for i, p in enumerate(["p25", "p50", "p75"])], "max")


GRID_POINTS = 101
BINS = 20


def score_distribution(spark: SparkSession, data_dir: str, column: str = "target") -> DataFrame:
    """Gaussian kernel density on a 101-point grid over [0, 1] and a 20-bin
    histogram, as a table.

    The bandwidth needs n and the deviation (one small aggregate); the 101
    densities are then 101 sums in a single aggregate over value counts, so
    no row is paired with the grid.
    """
    values = comments(spark, data_dir).select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("cnt")).cache()
    s = counts.agg(F.sum("cnt").alias("n"), F.sum(F.col("cnt") * F.col("v")).alias("s1"),
                   F.sum(F.col("cnt") * F.col("v") * F.col("v")).alias("s2")).first()
    n = int(s.n or 0)
    grid = spark.range(GRID_POINTS).select((F.col("id") / F.lit(100.0)).alias("x"),
                                           F.least(F.floor(F.col("id") / 5), F.lit(BINS - 1)).cast("int").alias("bin"))
    bins = (counts.groupBy(F.least(F.floor(F.col("v") * BINS), F.lit(BINS - 1)).cast("int").alias("bin"))
            .agg(F.sum("cnt").cast("bigint").alias("count")))
    if n < 2:
        dens = grid.select("x", F.lit(None).cast("double").alias("density"))
    else:
        var = (float(s.s2) - float(s.s1) ** 2 / n) / (n - 1)
        std = math.sqrt(max(var, 0.0))
        h = 1.06 * std * n ** (-0.2)
        if h == 0:
            dens = grid.select("x", F.lit(None).cast("double").alias("density"))
        else:
            norm = 1.0 / (math.sqrt(2 * math.pi) * h * n)
            xs = [i / 100.0 for i in range(GRID_POINTS)]
            sums = counts.agg(*[F.sum(F.col("cnt") * F.exp(-0.5 * ((F.lit(x) - F.col("v")) / h) ** 2)).alias(f"d{i}")
                                for i, x in enumerate(xs)])
            dens = sums.select(F.explode(F.array(*[
                F.struct(F.lit(x).alias("x"), (F.col(f"d{i}") * norm).alias("density")) for i, x in enumerate(xs)]))
                .alias("r")).select("r.*")
    return (grid.join(dens, "x").join(F.broadcast(bins), "bin", "left")
            .select("x", "density", "bin", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Percentiles of target and comment length per label from mergeable
    quantile sketches; rank error at most 1/accuracy of n, values actual."""
    df = comments(spark, data_dir).select(
        "id", lb.binary_label("target").alias("label"), F.col("target").cast("double").alias("target"),
        comment_length("comment_text").cast("double").alias("comment_length")).dropDuplicates(["id"])
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    wide = df.groupBy("label").agg(F.percentile_approx("target", probs, accuracy).alias("t"),
                                   F.percentile_approx("comment_length", probs, accuracy).alias("c"))
    rows = [F.struct(F.lit(name).alias("col_name"), F.lit(p).alias("prob"), F.col(src)[i].alias("value"))
            for name, src in (("target", "t"), ("comment_length", "c")) for i, p in enumerate(QUANTILE_PROBS)]
    return (wide.select(F.col("label").cast("int"), F.explode(F.array(*rows)).alias("r"))
            .select("r.col_name", "label", "r.prob", "r.value").where(F.col("value").isNotNull()))


CREATED_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]X"


def parse_created(c: Column) -> Column:
    """created_date text as a UTC timestamp, with or without fractions; null if unparseable."""
    return F.try_to_timestamp(c, F.lit(CREATED_FORMAT))


def article_toxicity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article: comments, toxic count and share, rejected, funny total
    and first comment time. A hot article is pre-aggregated map-side."""
    df = distinct_comments(spark, data_dir)
    label = lb.binary_label("target")
    return (df.groupBy("article_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("comments"), F.sum(label).cast("bigint").alias("toxic"),
        F.count_if(F.col("rating") == "rejected").cast("bigint").alias("rejected"),
        F.sum("funny").cast("bigint").alias("funny_total"),
        F.min(parse_created(F.col("created_date"))).alias("first_comment"))
        .withColumn("toxic_share", F.col("toxic") / F.col("comments"))
        .select("article_id", "comments", "toxic", "toxic_share", "rejected", "funny_total", "first_comment"))


def article_hourly_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article and UTC creation hour: comments, toxic count and share,
    the article's share over all its hours, and the toxic comments above
    what that share predicts (``excess_toxic``), to find hours when abuse on
    an article spikes. Comments without a parseable time form the null hour.

    The aggregate combines map-side, so the busiest article reaches the
    shuffle as one partial row per hour and task. The article's share is a
    window over those hourly rows, so the comments are aggregated once and
    the busiest article's window holds one row per hour it spans.
    """
    df = distinct_comments(spark, data_dir).select(
        "article_id", F.date_trunc("hour", parse_created(F.col("created_date"))).alias("hour"),
        lb.binary_label("target").alias("label"))
    hourly = (df.groupBy("article_id", "hour")
              .agg(F.count(F.lit(1)).cast("bigint").alias("comments"), F.sum("label").cast("bigint").alias("toxic")))
    article = Window.partitionBy("article_id")
    share = (F.sum("toxic").over(article) / F.sum("comments").over(article)).alias("article_toxic_share")
    return (hourly.select("*", share)
            .select("article_id", "hour", "comments", "toxic", (F.col("toxic") / F.col("comments")).alias("toxic_share"),
                    "article_toxic_share",
                    (F.col("toxic") - F.col("comments") * F.col("article_toxic_share")).alias("excess_toxic")))


# SQL statements of the same results.
_DEDUP = "c AS (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id) = 1)"
_LABEL = "CAST(CASE WHEN target > 0.5 THEN 1 ELSE 0 END AS INTEGER)"


def _profile_sql(fields: list[tuple[str, str]]) -> str:
    parts = []
    for name, dtype in fields:
        parts.append(f"""SELECT '{name}' AS col_name, '{dtype}' AS data_type, count({name}) AS num_values,
  count(*) - count({name}) AS num_nulls,
  count(DISTINCT {name}) + CASE WHEN count(*) > count({name}) THEN 1 ELSE 0 END AS unique_values,
  (SELECT CAST({name} AS VARCHAR) FROM comments WHERE {name} IS NOT NULL GROUP BY {name}
   ORDER BY count(*) DESC, {name} LIMIT 1) AS most_common,
  CASE WHEN count({name}) > 0 THEN (SELECT count(*) FROM comments WHERE {name} IS NOT NULL GROUP BY {name}
   ORDER BY count(*) DESC LIMIT 1) / count({name}) * 100 END AS prevalence FROM comments""")
    return " UNION ALL ".join(parts)


def _comment_fields() -> list[tuple[str, str]]:
    from toxlens.sources.tables import COMMENTS_SCHEMA
    return [(f.name, f.dataType.simpleString()) for f in COMMENTS_SCHEMA.fields]


PROFILE_COLUMNS_SQL = _profile_sql(_comment_fields())


def _roles_sql(overrides: dict[str, str] | None) -> str:
    geo = " OR ".join(f"contains(col_name, '{w}')" for w in GEO_WORDS)
    role = (f"CASE WHEN {geo} THEN 'geo' WHEN contains(col_name, 'id') OR contains(col_name, 'ID') THEN 'ID' "
            f"WHEN data_type IN ('timestamp', 'date') THEN 'datetime' WHEN unique_values IN (1, 2) THEN 'binary' "
            f"WHEN data_type IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double') THEN 'numeric' "
            f"WHEN unique_values <= 6 THEN 'multi' ELSE 'tops' END")
    if overrides:
        cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in overrides.items())
        role = f"coalesce(CASE col_name {cases} END, {role})"
    return role


INFER_COLUMN_ROLES_SQL = f"SELECT col_name, {_roles_sql(None)} AS col_type FROM ({PROFILE_COLUMNS_SQL})"
OVERRIDE_COLUMN_ROLES_SQL = f"SELECT col_name, {_roles_sql(ROLE_OVERRIDES)} AS col_type FROM ({PROFILE_COLUMNS_SQL})"
PROFILE_COMMENT_TABLE_SQL = (f"SELECT col_name, data_type, {_roles_sql(ROLE_OVERRIDES)} AS col_type, num_values, "
                             f"num_nulls, unique_values, most_common, prevalence FROM ({PROFILE_COLUMNS_SQL})")

VALUE_COUNTS_SQL = f"""WITH {_DEDUP}, v AS (SELECT {_LABEL} AS label, count(*) AS rows FROM c
  WHERE target IS NOT NULL GROUP BY 1)
SELECT label, rows, rows / sum(rows) OVER () AS share,
  CASE WHEN sum(rows) OVER () - rows > 0 THEN rows / (sum(rows) OVER () - rows) END AS odds FROM v"""

DISTINCT_VALUES_SQL = """SELECT CAST(round(CAST(target AS DECIMAL(20, 10)), 3) AS DOUBLE) AS value, count(*) AS n_raw
FROM (SELECT DISTINCT target FROM comments WHERE target IS NOT NULL) GROUP BY 1"""

COHORT_MEANS_SQL = f"WITH {_DEDUP} " + " UNION ALL ".join(
    [f"SELECT '{c}' AS cohort, count(*) FILTER (WHERE {c} > 0) AS rows, avg(target) FILTER (WHERE {c} > 0) "
     f"AS mean_target FROM c" for c in REACTIONS]
    + [f"SELECT '{c}', count(*) FILTER (WHERE {c} > 0.5), avg(target) FILTER (WHERE {c} > 0.5) FROM c"
       for c in IDENTITY_COLUMNS])

THRESHOLD_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT CAST({t} AS BIGINT) AS threshold, count(*) FILTER (WHERE toxicity_annotator_count > {t}) AS toxicity_rows, "
     f"count(*) FILTER (WHERE identity_annotator_count > {t}) AS identity_rows FROM comments" for t in THRESHOLDS]
    + ["SELECT NULL, count(*), count(*) FROM comments"])

DESCRIBE_BY_CLASS_SQL = f"""WITH {_DEDUP},
d AS (SELECT CAST({_LABEL} AS VARCHAR) AS label, CAST(target AS DOUBLE) AS target,
      CAST(length(comment_text) AS DOUBLE) AS comment_length, CAST(funny AS DOUBLE) AS funny,
      CAST(likes AS DOUBLE) AS likes, CAST(toxicity_annotator_count AS DOUBLE) AS toxicity_annotator_count FROM c),
u AS (UNPIVOT d ON target, comment_length, funny, likes, toxicity_annotator_count INTO NAME col_name VALUE v),
g AS (SELECT col_name, label AS grp, v FROM u UNION ALL SELECT col_name, 'all', v FROM u)
SELECT col_name, grp, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM g GROUP BY col_name, grp"""

SCORE_DISTRIBUTION_SQL = """WITH v AS (SELECT target AS v FROM comments WHERE target IS NOT NULL),
s AS (SELECT count(*) AS n, 1.06 * stddev_samp(v) * pow(count(*), -0.2) AS h FROM v),
g AS (SELECT i / 100.0 AS x, least(i // 5, 19) AS bin FROM range(101) t(i)),
d AS (SELECT x, sum(exp(-0.5 * pow((x - v) / h, 2))) / (sqrt(2 * pi()) * h * n) AS density FROM g, v, s GROUP BY x, h, n),
b AS (SELECT CAST(least(floor(v * 20), 19) AS INTEGER) AS bin, count(*) AS count FROM v GROUP BY 1)
SELECT g.x, d.density, CAST(g.bin AS INTEGER) AS bin, coalesce(b.count, 0) AS count FROM g JOIN d USING (x)
LEFT JOIN b ON b.bin = g.bin"""

ARTICLE_TOXICITY_SUMMARY_SQL = f"""WITH {_DEDUP}
SELECT article_id, count(*) AS comments, sum({_LABEL}) AS toxic, sum({_LABEL}) / count(*) AS toxic_share,
  count(*) FILTER (WHERE rating = 'rejected') AS rejected, sum(funny) AS funny_total,
  min(try_strptime(created_date, ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z'])) AS first_comment
FROM c GROUP BY article_id"""

ARTICLE_HOURLY_TOXICITY_SQL = f"""WITH {_DEDUP},
h AS (SELECT article_id,
        date_trunc('hour', try_strptime(created_date, ['%Y-%m-%d %H:%M:%S.%f%z', '%Y-%m-%d %H:%M:%S%z'])) AS hour,
        count(*) AS comments, sum({_LABEL}) AS toxic FROM c GROUP BY ALL),
a AS (SELECT article_id, sum(toxic) / sum(comments) AS article_toxic_share FROM h GROUP BY article_id)
SELECT article_id, hour, comments, toxic, toxic / comments AS toxic_share, article_toxic_share,
  toxic - comments * article_toxic_share AS excess_toxic FROM h JOIN a USING (article_id)"""
