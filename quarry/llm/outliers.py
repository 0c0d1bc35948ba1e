"""Quality rules: documents whose statistics are multivariate outliers of their group.

The groups are language and source. Each group's centre and spread are estimated by the
minimum covariance determinant: starting from medians and quartiles, the three quarters of
the rows nearest to the centre give the next mean and covariance, a few times over. A
document far from its group's centre by Mahalanobis distance is rejected. Groups of any
size are handled by aggregation alone, with DataFrame and SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, spread_for_parsing
from quarry.sources.work import WorkTables

#: Squared distance, in units of a normal group's, beyond which a document is rejected.
CUTOFF = 50.0
NEAR_SHARE = 0.75
STEPS = 3
#: Up to so many groups (about 150 bytes each) are broadcast.
BROADCAST_GROUPS = 100_000
#: Transformed statistics, and the least standard deviation that counts as spread: most
#: documents have no symbols at all, which must not make a single one an outlier.
STATISTICS = {
    "x0": ("ln(n_words)", 0.3),
    "x1": ("ln(word_chars / n_words)", 0.1),
    "x2": ("ln(1 + 10 * n_symbols / n_words)", 0.2),
    "x3": ("n_repeat_words / n_words", 0.08),
}
_MIDDLE = 3.357  # median of the squared distance of four normal variables


def text_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Word, symbol and repetition counts of every text; a null text counts as empty.

    ``n_repeat_words`` counts the words within three-word windows found twice or more. The
    windows are sorted by hashes whose low bits hold the position, which brings equal windows
    together; neighbours are then compared by their whole hashes.
    """
    names = [f"`{c}`" for c in keep]
    step = docs.select(*names, F.coalesce(F.col(text), F.lit("")).alias("_text")).selectExpr(
        *names, "_text", r"array_remove(split(_text, r'[\x20\x09-\x0D]+'), '') AS _words",
        r"filter(split(_text, '\n'), l -> btrim(l, ' \t\n\u000b\u000c\r') != '') AS _lines")
    step = step.selectExpr(
        *names, "CAST(size(_words) AS BIGINT) AS n_words", "CAST(length(array_join(_words, '')) AS BIGINT) AS word_chars",
        "CAST(length(regexp_replace(_text, '[^#*$%&|<>]+', '')) AS BIGINT) AS n_symbols",
        "CAST(size(_lines) - size(array_distinct(_lines)) AS BIGINT) AS n_dup_lines",
        "transform(_words, w -> xxhash64(w)) AS _h", "CAST(ceil(log2(size(_words) + 2)) AS INT) AS _b")
    counts = [*names, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    place = "int({} & (shiftleft(1L, _b) - 1))"
    window = "xxhash64(get(_h, {0}), get(_h, {0} + 1), get(_h, {0} + 2))"
    step = step.selectExpr(*counts, "_b", "_h", f"""sort_array(transform(
        CASE WHEN n_words >= 3 THEN sequence(0L, n_words - 3) ELSE array() END,
        i -> shiftleft({window.format("int(i)")}, _b) | i)) AS _sorted""")
    same = " OR ".join(
        f"(shiftright(x, _b) = shiftright({other}, _b) AND {window.format(place.format('x'))} = {window.format(place.format(other))})"
        for other in ("get(_sorted, i - 1)", "get(_sorted, i + 1)"))
    step = step.selectExpr(*counts, "_b", f"""sort_array(transform(
        filter(_sorted, (x, i) -> {same}),
        x -> x & (shiftleft(1L, _b) - 1))) AS _starts""")
    return step.selectExpr(*counts, """aggregate(_starts, named_struct('last', -3L, 'n', 0L),
        (s, p) -> named_struct('last', p, 'n', s.n + least(3L, p - s.last)), s -> s.n) AS n_repeat_words""")


def _distance() -> str:
    """Squared Mahalanobis distance by forward substitution through the Cholesky factor."""
    solved: list[str] = []
    for i, name in enumerate(STATISTICS):
        known = "".join(f" - l{i}{j} * {z}" for j, z in enumerate(solved))
        solved.append(f"(({name} - m{i}{known}) / l{i}{i})")
    return " + ".join(f"{z} * {z}" for z in solved)


def _factor(moments: DataFrame, tables: WorkTables) -> DataFrame:
    """Means ``m`` and Cholesky factor ``l`` from the covariances ``c`` of each group."""
    out = moments
    for i, (_, floor) in enumerate(STATISTICS.values()):
        for j in range(i + 1):
            used = "".join(f" - l{i}{k} * l{j}{k}" for k in range(j))
            least = floor ** 2
            out = out.withColumn(f"l{i}{j}", F.expr(
                f"sqrt(greatest(c{i}{i} + {least}{used}, {least}))" if i == j else f"(c{i}{j}{used}) / l{j}{j}"))
    return tables.keep(out.select("part", *[f"m{i}" for i in range(4)], *[f"l{i}{j}" for i in range(4) for j in range(i + 1)]))


def reject_outliers(statistics: DataFrame, group: tuple[str, ...], tables: WorkTables,
                    cutoff: float = CUTOFF) -> DataFrame:
    """``statistics`` with ``distance`` from the group's centre and ``typical``.

    Rows without words have no distance and are not typical. A null in a group column is a
    value like any other, and a group too small to estimate is judged by the least spreads.
    """
    points = tables.keep(statistics.withColumn("part", F.xxhash64(*group)).selectExpr(
        "*", *[f"CASE WHEN n_words > 0 THEN {form} END AS {name}" for name, (form, _) in STATISTICS.items()]))
    known = points.filter("n_words > 0")
    names = list(STATISTICS)
    pairs = [(i, j) for i in range(4) for j in range(i + 1)]
    quartiles = known.groupBy("part").agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in names])
    model = _factor(quartiles.select(
        "part", *[F.col(x)[1].alias(f"m{i}") for i, x in enumerate(names)],
        *[(F.pow((F.col(names[i])[2] - F.col(names[i])[0]) / 1.35, 2) if i == j else F.lit(0.0)).alias(f"c{i}{j}")
          for i, j in pairs]), tables)
    few = model.count() <= BROADCAST_GROUPS

    def of_group(table: DataFrame) -> DataFrame:
        """A row per group, sent to the documents where they are few: a large group then stays spread out."""
        return F.broadcast(table) if few else table

    for _ in range(STEPS):
        measured = known.join(of_group(model), "part").withColumn("distance", F.expr(_distance())).select("part", *names, "distance")
        reach = tables.keep(measured.groupBy("part").agg(F.percentile_approx("distance", NEAR_SHARE, 1000).alias("reach")))
        near = measured.join(of_group(reach), "part").filter("distance <= reach")
        model = _factor(near.groupBy("part").agg(
            *[F.avg(x).alias(f"m{i}") for i, x in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i, j in pairs]), tables)
    measured = points.join(of_group(model), "part", "left").withColumn("distance", F.expr(_distance()))
    scale = tables.keep(measured.groupBy("part").agg(F.percentile_approx("distance", 0.5, 1000).alias("middle")))
    return (measured.join(of_group(scale), "part", "left")
            .withColumn("distance", F.col("distance") / F.greatest(F.col("middle") / _MIDDLE, F.lit(1.0)))
            .withColumn("typical", F.coalesce(F.col("distance") <= cutoff, F.lit(False)))
            .select(*statistics.columns, "distance", "typical"))


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, the fixed rules, and the outlier verdict."""
    docs = spread_for_parsing(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source"))
    judged = reject_outliers(text_statistics(docs, keep=("doc_id", "lang", "source")), ("lang", "source"),
                             WorkTables(spark, "outliers"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("typical")).alias("kept"), "distance")
