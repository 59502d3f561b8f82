"""Splits and samples of the distinct rated comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions import labels as lb
from toxlens.operators import sampling as sm
from toxlens.sources.tables import distinct_comments


def labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comment ids with their binary label."""
    return distinct_comments(spark, data_dir).select("id", lb.binary_label("target").alias("label"))


def random_split(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """About 80/20 train/test by a keyed hash of the id."""
    return sm.random_split(distinct_comments(spark, data_dir).select("id"), ratio)


def train_val_test(spark: SparkSession, data_dir: str, proportion: float = 0.2) -> DataFrame:
    """Bootstrapped training draws plus the halved hold-out."""
    return sm.train_val_test(spark, distinct_comments(spark, data_dir).select("id"), proportion)


def exact_split(spark: SparkSession, data_dir: str, train_perc: float = 0.8) -> DataFrame:
    """First share of ids in ascending order train, the rest test."""
    return sm.exact_split(distinct_comments(spark, data_dir).select("id"), train_perc).select("id", "pos", "part")


def sample_exact(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Exactly n distinct comments without replacement."""
    return sm.sample_exact(distinct_comments(spark, data_dir).select("id"), n)


def bootstrap_sample(spark: SparkSession, data_dir: str, frac: float = 0.5) -> DataFrame:
    """round(frac * N) draws with replacement."""
    return sm.bootstrap_sample(spark, distinct_comments(spark, data_dir).select("id"), frac)


def matched_validation_sample(spark: SparkSession, data_dir: str, proportion: float = 0.2) -> DataFrame:
    """Validation rows sized to a fifth of the training draws."""
    sets = train_val_test(spark, data_dir, proportion).cache()
    return sm.matched_validation_sample(spark, sets)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible permutation of the ids, numbered from 0."""
    return sm.shuffle_rows(distinct_comments(spark, data_dir).select("id"))


QUOTAS = {lb.SUPER_TOXIC: 10, lb.TOXIC: 20, lb.NOT_TOXIC: 70}


def class_quota_sample(spark: SparkSession, data_dir: str, quotas: dict | None = None) -> DataFrame:
    """The first comments of each severity band by id."""
    bands = distinct_comments(spark, data_dir).select("id", lb.severity_band("target").alias("cat"))
    return sm.first_per_group(bands, "cat", quotas or QUOTAS).select("id", "cat", "band_rank")


def undersample_majority(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """All toxic comments plus k times as many non-toxic ones."""
    return sm.undersample_majority(labelled_ids(spark, data_dir).cache(), k)


def rebalance_multiples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sets 1:3, 2:2 and 3:1 of 4P rows."""
    return sm.rebalance_multiples(labelled_ids(spark, data_dir).cache())


def rebalance_to_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets at shares 0.35 to 0.75 of toxic rows, plus the control set."""
    return sm.rebalance_to_ratios(labelled_ids(spark, data_dir).cache())


_DEDUP = "c AS (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id) = 1)"


def u_sql(salt: str, key: str = "id") -> str:
    """The keyed unit hash in SQL."""
    return f"CAST('0x' || substr(md5('{salt}:1008:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296"


def h_sql(salt: str, key: str = "id") -> str:
    return f"md5('{salt}:1008:' || CAST({key} AS VARCHAR))"


_LABEL = "CAST(CASE WHEN target > 0.5 THEN 1 ELSE 0 END AS INTEGER)"

RANDOM_SPLIT_SQL = (f"WITH {_DEDUP} SELECT id, CASE WHEN {u_sql('split')} < 0.8 THEN 'train' "
                    f"ELSE 'test' END AS part FROM c")

_POOL = f"""{_DEDUP},
pool AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos FROM c WHERE {u_sql('split')} < 0.8),
n AS (SELECT count(*) AS n, CAST(round_even(0.2 * count(*), 0) AS BIGINT) AS d FROM pool),
draws AS (SELECT unnest(range(d)) AS j, n FROM n),
train AS (SELECT 'train' AS set_name, p.id, CAST(j AS BIGINT) AS copy_no FROM draws
          JOIN pool p ON p.pos = CAST(floor({u_sql('boot', 'j')} * n) AS BIGINT)),
rest AS (SELECT CASE WHEN {u_sql('valtest')} < 0.5 THEN 'val' ELSE 'test' END AS set_name, id,
         CAST(0 AS BIGINT) AS copy_no FROM c WHERE NOT ({u_sql('split')} < 0.8)),
sets AS (SELECT * FROM train UNION ALL SELECT * FROM rest)"""

TRAIN_VAL_TEST_SQL = f"WITH {_POOL} SELECT set_name, id, copy_no FROM sets"

EXACT_SPLIT_SQL = f"""WITH {_DEDUP}, p AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos,
  count(*) OVER () AS n FROM c)
SELECT id, CAST(pos AS BIGINT) AS pos, CASE WHEN pos < round_even(n * 0.8, 0) THEN 'train' ELSE 'test' END
  AS part FROM p"""

SAMPLE_EXACT_SQL = f"""WITH {_DEDUP}, r AS (SELECT id, row_number() OVER (ORDER BY {h_sql('sample')}, id)
  AS draw_rank FROM c) SELECT id, CAST(draw_rank AS BIGINT) AS draw_rank FROM r WHERE draw_rank <= 1000"""

BOOTSTRAP_SAMPLE_SQL = f"""WITH {_DEDUP},
p AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos FROM c),
n AS (SELECT count(*) AS n, CAST(round_even(0.5 * count(*), 0) AS BIGINT) AS d FROM p),
draws AS (SELECT unnest(range(d)) AS j, n FROM n)
SELECT CAST(j AS BIGINT) AS draw, p.id FROM draws JOIN p ON p.pos = CAST(floor({u_sql('boot', 'j')} * n) AS BIGINT)"""

MATCHED_VALIDATION_SAMPLE_SQL = f"""WITH {_POOL},
k AS (SELECT CAST(ceil(0.2 * (SELECT count(*) FROM sets WHERE set_name = 'train')) AS BIGINT) AS k,
       (SELECT count(*) FROM sets WHERE set_name = 'val') AS m),
v AS (SELECT id, row_number() OVER (ORDER BY {h_sql('valsample')}, id) AS r,
      row_number() OVER (ORDER BY id) - 1 AS pos FROM sets WHERE set_name = 'val'),
without_rep AS (SELECT id, CAST(0 AS BIGINT) AS copy_no FROM v, k WHERE k.m >= k.k AND r <= k.k),
with_rep AS (SELECT v.id, CAST(j AS BIGINT) AS copy_no FROM
  (SELECT unnest(range(k.k)) AS j, m FROM k WHERE k.m < k.k) d
  JOIN v ON v.pos = CAST(floor({u_sql('valdraw', 'j')} * d.m) AS BIGINT))
SELECT * FROM without_rep UNION ALL SELECT * FROM with_rep"""

SHUFFLE_ROWS_SQL = (f"WITH {_DEDUP} SELECT id, CAST(row_number() OVER (ORDER BY {h_sql('shuffle')}, id) - 1 "
                    f"AS BIGINT) AS pos FROM c")

CLASS_QUOTA_SAMPLE_SQL = f"""WITH {_DEDUP},
b AS (SELECT id, CASE WHEN target > 0.8 THEN 'super toxic' WHEN target > 0.5 THEN 'toxic'
      ELSE 'not toxic' END AS cat FROM c),
r AS (SELECT id, cat, row_number() OVER (PARTITION BY cat ORDER BY id) AS band_rank FROM b)
SELECT id, cat, CAST(band_rank AS INTEGER) AS band_rank FROM r
WHERE band_rank <= CASE cat WHEN 'super toxic' THEN 10 WHEN 'toxic' THEN 20 ELSE 70 END"""

_NEG = f"""{_DEDUP},
l AS (SELECT id, {_LABEL} AS label FROM c),
np AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q FROM l),
neg AS (SELECT id, row_number() OVER (ORDER BY {h_sql('neg')}, id) - 1 AS neg_pos FROM l WHERE label = 0)"""

UNDERSAMPLE_MAJORITY_SQL = f"""WITH {_NEG}
SELECT id, label FROM l WHERE label = 1
UNION ALL SELECT id, 0 FROM neg, np WHERE neg_pos < 3 * np.p"""

REBALANCE_MULTIPLES_SQL = f"""WITH {_NEG},
plans AS (SELECT * FROM (VALUES (1, 3), (2, 2), (3, 1)) t(a, b))
SELECT a || ':' || b AS balance, l.id, CAST(unnest(range(1, a + 1)) AS INTEGER) AS copy_no, 1 AS label
FROM plans, l WHERE l.label = 1
UNION ALL
SELECT a || ':' || b, neg.id, 1, 0 FROM plans, neg, np WHERE neg_pos < b * np.p"""

REBALANCE_TO_RATIOS_SQL = f"""WITH {_NEG},
r AS (SELECT ratio, CAST(floor((p + q) * CAST(ratio AS DOUBLE)) AS BIGINT) AS d, p, q
      FROM (VALUES (0.35), (0.5), (0.6), (0.65), (0.75)) t(ratio), np),
k AS (SELECT CAST(ratio AS DOUBLE) AS ratio, d // p AS k, p + q - d AS m, p,
      (p * (d // p)) / (p * (d // p) + (p + q - d)) AS achieved FROM r)
SELECT k.ratio, l.id, CAST(unnest(range(1, k.k + 1)) AS INTEGER) AS copy_no, 1 AS label, achieved
FROM k, l WHERE l.label = 1
UNION ALL SELECT k.ratio, neg.id, 1, 0, achieved FROM k, neg WHERE neg_pos < k.m
UNION ALL SELECT NULL, l.id, 1, l.label, (SELECT p / (p + q) FROM np) FROM l"""
