"""Distributed statistics: correlation, one-way ANOVA, group summaries, box statistics,
scatter counts and log-scaled summaries. Every statistic is built from mergeable
aggregates, so partial aggregation runs before the shuffle and no group is collected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def with_totals(per_group: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row table of overall figures to every group row.

    The one row is an uncorrelated scalar subquery (a struct of all its columns), computed
    once and read by each group row, so there is no join and the group rows stay where
    they are, however many groups there are.
    """
    row = totals.select(F.struct(*[F.col(c) for c in totals.columns]).alias("__t")).scalar()
    return per_group.withColumns({c: row.getField(c) for c in totals.columns})


def pearson(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Pearson r of ``x`` and ``y`` over complete pairs, with ``pairs`` = pairs used.

    r = sample covariance / product of sample standard deviations. It is NULL with fewer
    than two pairs or a constant column (where ``corr`` would divide by zero). Without
    ``by`` there is always one row; with ``by``, one row per group holding a complete pair.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    pairs = df.select(*_cols(by), xs.alias("__x"), ys.alias("__y")).filter(
        F.col("__x").isNotNull() & F.col("__y").isNotNull()
    )
    grouped = pairs.groupBy(*_cols(by)) if by else pairs.groupBy()
    agg = grouped.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp("__x", "__y").alias("__cov"),
        F.stddev_samp("__x").alias("__sx"),
        F.stddev_samp("__y").alias("__sy"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("__sx") > 0) & (F.col("__sy") > 0)
    r = F.when(ok, F.col("__cov") / (F.col("__sx") * F.col("__sy")))
    # Rounding can leave |r| a hair above 1 for perfectly linear data.
    r = F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
    return agg.select(*_cols(by), r.alias("r"), F.col("pairs").cast("bigint"))


def f_distribution_sf(f: Column, df1: Column, df2: Column) -> Column:
    """P(F(df1, df2) > f): the regularized incomplete beta I_x(df2/2, df1/2) at
    x = df2 / (df2 + df1 f), evaluated by the Commons Math library bundled with Spark.
    NULL in gives NULL out."""
    x = df2 / (df2 + df1 * f)
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (df2 / 2).cast("double"),
        (df1 / 2).cast("double"),
    ).cast("double")


def group_moments(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: rows, and over the non-null values their count ``n``, mean ``m``,
    population variance ``vp``, sample deviation, minimum and maximum. One aggregation;
    every per-group statistic below can be read off this small table."""
    v = F.col(value).cast("double")
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("n"),
        F.avg(v).alias("m"),
        F.var_pop(v).alias("vp"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("lo"),
        F.max(v).alias("hi"),
    )


def anova_from_moments(moments: DataFrame) -> DataFrame:
    """One-way ANOVA from a table of group moments (``n``, ``m``, ``vp`` per group; groups
    with n = 0 are not groups).

    With k groups, N values, sizes n_i, means m_i, population variances v_i and grand mean
    m: SSB = sum n_i (m_i - m)^2, SSW = sum n_i v_i, df1 = k - 1, df2 = N - k,
    F = (SSB/df1) / (SSW/df2). F and the p-value are NULL when k < 2, N = k or SSW = 0.
    One row: f_statistic, df1, df2, p_value.
    """
    groups = moments.filter(F.col("n") > 0).select("n", "m", "vp")
    grand = groups.agg((F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("gm"))
    groups = with_totals(groups, grand)
    totals = groups.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("N"),
        F.sum(F.col("n") * F.pow(F.col("m") - F.col("gm"), 2)).alias("ssb"),
        F.sum(F.col("n") * F.col("vp")).alias("ssw"),
    )
    df1 = F.col("k") - 1
    df2 = F.coalesce(F.col("N"), F.lit(0)) - F.col("k")
    ok = (F.col("k") >= 2) & (df2 > 0) & (F.col("ssw") > 0)
    f = F.when(ok, (F.col("ssb") / df1) / (F.col("ssw") / df2))
    out = totals.select(
        f.alias("f_statistic"),
        df1.cast("bigint").alias("df1"),
        df2.cast("bigint").alias("df2"),
    )
    return out.withColumn(
        "p_value", f_distribution_sf(F.col("f_statistic"), F.col("df1"), F.col("df2"))
    )


def one_way_anova(df: DataFrame, group: str, value: str) -> DataFrame:
    """One-way ANOVA of ``value`` across ``group``, from group moments only (see
    :func:`anova_from_moments`)."""
    return anova_from_moments(group_moments(df, group, value))


def describe_by(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Typed count, mean, sample deviation, min and max of ``value`` per group (unlike
    ``DataFrame.describe``, which returns text)."""
    v = F.col(value).cast("double")
    return df.groupBy(*_cols(keys)).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def box_summary(
    df: DataFrame, keys: Sequence[str], value: str, whis: float = 1.5
) -> DataFrame:
    """Quartiles (linear interpolation at 1 + (n-1)p), whiskers at the most extreme values
    inside ``whis`` IQRs of the box, and the number of outliers, per group.

    Rows are counted once per group and distinct value, and everything is taken from those
    counts: one scan, and no row meets its group again. A group's distinct values are held
    together, which suits ratings; use :func:`approx_quartiles` for continuous columns.
    """
    keys = _cols(keys)
    v = F.col(value).cast("double").alias("__v")
    tally = df.select(*keys, v).where("__v is not null").groupBy(*keys, "__v").agg(F.count("*").alias("__n"))
    quartiles = F.percentile("__v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("__n"))
    groups = tally.groupBy(*keys).agg(
        F.coalesce(F.sum("__n"), F.lit(0)).alias("n"),
        quartiles.alias("__q"),
        F.collect_list(F.struct("__v", "__n")).alias("__values"),
    )
    q1, median, q3 = (F.col("__q")[i] for i in range(3))
    reach = whis * (q3 - q1)
    inside = F.filter("__values", lambda x: x["__v"].between(q1 - reach, q3 + reach))
    kept = F.aggregate(inside, F.lit(0).cast("bigint"), lambda total, x: total + x["__n"])
    return groups.select(
        *keys,
        "n",
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        F.array_min(inside)["__v"].alias("lower_whisker"),
        F.array_max(inside)["__v"].alias("upper_whisker"),
        (F.col("n") - kept).alias("outliers"),
    )


def approx_quartiles(
    df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate q1, median and q3 per group, each a value present in the group.

    ``percentile_approx`` keeps a mergeable sketch, so each partition summarises its rows
    before the shuffle and a very large group costs no more memory than a small one. Its
    rank error is at most n / ``accuracy``.
    """
    v = F.col(value)
    agg = df.filter(v.isNotNull()).groupBy(*_cols(keys)).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("__q"),
    )
    return agg.select(
        *_cols(keys),
        F.col("n").cast("bigint"),
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
    )


def scatter_points(df: DataFrame, x: str, y: str, bin_width=None) -> DataFrame:
    """The points behind a scatter plot, counted: one row per distinct (x, y), with ``x``
    binned to ``floor(x / bin_width) * bin_width`` when a width is given."""
    xc = F.col(x)
    if bin_width is not None:
        xc = (F.floor(xc / F.lit(bin_width)) * F.lit(bin_width)).cast("bigint")
    return (
        df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(xc.alias(f"{x}_bin" if bin_width is not None else x), F.col(y).cast("double").alias(y))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def log_summary_with_overall(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: rows with a value, sum and mean of log10(value) (values <= 0 have no
    logarithm and are skipped there only) and the plain mean; beside them the overall mean
    and sample standard deviation over all rows with a value.

    The overall figures are one global aggregation (a one-row table) read by each group
    row as a scalar subquery, so any number of groups stays spread over the cluster.
    """
    keys = _cols(keys)
    v = F.col(value).cast("double")
    logv = F.when(v > 0, F.log10(v))
    counted = df.filter(v.isNotNull())
    per = counted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("businesses"),
        F.sum(logv).alias("log_review_sum"),
        F.avg(logv).alias("log_review_mean"),
        F.avg(v).alias("review_mean"),
    )
    overall = counted.agg(
        F.avg(v).alias("overall_mean"), F.stddev_samp(v).alias("overall_stddev")
    )
    return with_totals(per, overall).select(
        *keys,
        F.col("businesses").cast("bigint"),
        "log_review_sum",
        "log_review_mean",
        "review_mean",
        "overall_mean",
        "overall_stddev",
    )
