"""Score segmentations: client and product RFM segments and churn tiers.

Each entity gets a score (RFM score, or churn score), the score is cut by a
one-dimensional k-means, and clusters are named in rank order: RFM segments
by centroid descending, churn tiers by centroid ascending (Safe is the
lowest risk).  Naming by rank, not by the arbitrary cluster number, is what
makes the names mean something.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.dates import as_of_literal, whole_days
from salescope.functions.scaling import minmax_scale
from salescope.operators.aggregates import DEFAULT_AS_OF, entity_rfm, first_product_names, rfm_as_of
from salescope.operators.kmeans import Centroids1D, fit_kmeans_1d, fit_kmeans_1d_groups, grouped_cluster
from salescope.operators.ranking import running_total
from salescope.operators.scores import churn_score, rfm_score
from salescope.plans.abc import report_folder
from salescope.sources.reports import write_csv_report
from salescope.sources.sales import load_clean_lines
from salescope.sources.worktables import cut_lineage

# Segment names in rank order (first name = highest RFM centroid).
CLIENT_SEGMENTS = ["Loyal-client", "Gold-client", "VIP-client", "Promising Customer",
                   "Cooling-down-client", "Hibernating", "Client-at-risk", "New-client"]
PRODUCT_SEGMENTS = ["Champions", "Great Performers", "Potential Stars", "Rising Stars", "Consistent Revenue",
                    "New Entrants", "Needs Attention", "Low Engagement", "At Risk", "Dormant"]
# Churn tiers in rank order (first name = lowest churn centroid).
CHURN_TIERS = ["Safe", "Low Risk", "Moderate Risk", "High Risk"]


def _name_by_rank(cluster: Column, k: int, names: list[str], descending: bool) -> Column:
    rank = (F.lit(k - 1) - cluster) if descending else cluster
    return F.element_at(F.array(*[F.lit(n) for n in names]), rank + 1)


def cut_scores(df: DataFrame, score_col: str, k: int, names: list[str], descending: bool,
               label_col: str) -> tuple[DataFrame, Centroids1D]:
    """Adds the cluster name and the distance to its centroid (``_distance``)."""
    df = cut_lineage(df)
    centroids = fit_kmeans_1d(df, score_col, k)
    cluster = centroids.cluster(F.col(score_col))
    out = (df.withColumn("_cluster", cluster)
           .withColumn(label_col, _name_by_rank(F.col("_cluster"), centroids.k, names, descending))
           .withColumn("_distance", F.abs(F.col(score_col) - centroids.centroid(F.col("_cluster"))))
           .drop("_cluster"))
    return out, centroids


def minmax_confidence(df: DataFrame) -> DataFrame:
    """``100 (1 - minmax(distance))``; all-equal distances give 100."""
    scaled = minmax_scale(df, ["_distance"], suffix="_scaled")
    return scaled.withColumn("confidence", F.least(F.lit(100.0), 100.0 * (1.0 - F.col("_distance_scaled")))) \
        .drop("_distance", "_distance_scaled")


def max_confidence(df: DataFrame) -> DataFrame:
    """``100 (1 - d / max d)``; 100 when every distance is 0."""
    max_d = df.select(F.max("_distance")).scalar()
    return df.withColumn(
        "confidence", F.when(max_d > 0, 100.0 * (1.0 - F.col("_distance") / max_d)).otherwise(F.lit(100.0))
    ).drop("_distance")


def client_segments(lines: DataFrame, k: int = 8) -> DataFrame:
    scored = rfm_score(entity_rfm(lines, "client_id"))
    cut, _ = cut_scores(scored, "rfm_score", k, CLIENT_SEGMENTS, True, "segment")
    return minmax_confidence(cut).select(
        "client_id", "recency", "frequency", "monetary", "rfm_score", "segment", "confidence")


def run_client_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients scored by RFM and cut into eight ranked segments."""
    return client_segments(load_clean_lines(spark, tables_dir))


def product_segments(lines: DataFrame, k: int = 10) -> DataFrame:
    scored = rfm_score(entity_rfm(lines, "product_id"))
    cut, _ = cut_scores(scored, "rfm_score", k, PRODUCT_SEGMENTS, True, "segment")
    return minmax_confidence(cut).join(first_product_names(lines), "product_id", "left").select(
        "product_id", "product_name", "recency", "frequency", "monetary", "rfm_score", "segment", "confidence")


def run_product_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products scored by RFM and cut into ten ranked segments."""
    return product_segments(load_clean_lines(spark, tables_dir))


def churn_tiers(lines: DataFrame, as_of: str = DEFAULT_AS_OF, k: int = 4) -> DataFrame:
    scored = churn_score(rfm_as_of(lines, as_of))
    cut, _ = cut_scores(scored, "churn_score", k, CHURN_TIERS, False, "tier")
    return max_confidence(cut).select("client_id", "recency", "frequency", "churn_score", "tier", "confidence")


def run_churn_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients' churn scores cut into four ranked risk tiers."""
    return churn_tiers(load_clean_lines(spark, tables_dir))


def segment_profile(segmented: DataFrame) -> DataFrame:
    total = segmented.select(F.count(F.lit(1))).scalar()
    return segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("clients"),
        F.avg(F.col("recency").cast("double")).alias("mean_recency"),
        F.avg(F.col("frequency").cast("double")).alias("mean_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("mean_monetary"),
        F.avg("rfm_score").alias("mean_rfm_score"),
        F.avg("confidence").alias("mean_confidence"),
    ).select("segment", "clients", (F.col("clients") * 100.0 / total).alias("share_pct"),
             "mean_recency", "mean_frequency", "mean_monetary", "mean_rfm_score", "mean_confidence")


def run_segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_profile(client_segments(load_clean_lines(spark, tables_dir)))


def product_segment_summary(segmented: DataFrame) -> DataFrame:
    per_product = segmented.select("product_id", "segment", "rfm_score", "confidence").dropDuplicates(["product_id"])
    total = per_product.select(F.count(F.lit(1))).scalar()
    return per_product.groupBy("segment").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("rfm_score").alias("mean_rfm_score"),
        F.avg("confidence").alias("mean_confidence"),
    ).select("segment", "products", (F.col("products") * 100.0 / total).alias("share_pct"),
             "mean_rfm_score", "mean_confidence")


def run_product_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_segment_summary(product_segments(load_clean_lines(spark, tables_dir)))


def churn_tier_intervals(tiers: DataFrame) -> DataFrame:
    return tiers.groupBy("tier").agg(F.min("churn_score").alias("min_score"), F.max("churn_score").alias("max_score"))


def run_churn_tier_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_tier_intervals(churn_tiers(load_clean_lines(spark, tables_dir)))


def churn_tier_summary(tiers: DataFrame) -> DataFrame:
    total = tiers.select(F.count(F.lit(1))).scalar()
    return tiers.groupBy("tier").agg(
        F.count(F.lit(1)).alias("clients"),
        F.avg("churn_score").alias("mean_score"),
        F.min("churn_score").alias("min_score"),
        F.max("churn_score").alias("max_score"),
        F.avg("confidence").alias("mean_confidence"),
    ).select(
        "tier", "clients", (F.col("clients") * 100.0 / total).alias("share_pct"), "mean_score",
        "min_score", "max_score",
        F.format_string("%.2f - %.2f", "min_score", "max_score").alias("interval"),
        "mean_confidence")


def run_churn_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_tier_summary(churn_tiers(load_clean_lines(spark, tables_dir)))


def silhouette_1d(df: DataFrame, value: str, label: str, key: str) -> DataFrame:
    """Exact silhouette of every row for clusters that are contiguous
    intervals of one value (as 1-D k-means gives), with no pairwise work.

    For a value s and a cluster U, the summed distance to U's members is
    ``s·n_U − S_U`` when U lies below s, ``S_U − s·n_U`` when above, and from
    running counts and sums along the value order when s is inside U.
    """
    stats = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("double")).alias("total"),
                                  F.min(value).alias("lo"), F.max(value).alias("hi"))
    stat_rows = stats.collect()  # one row per cluster
    with_one = df.withColumn("_one", F.lit(1)).withColumn("_v", F.col(value).cast("double"))
    # Both running totals walk the same total order (value, then key).
    ranked = running_total(with_one, "_one", [F.asc("_v"), F.asc(key)], "_count_le")
    ranked = running_total(ranked, "_v", [F.asc("_v"), F.asc(key)], "_sum_le")
    s = F.col("_v")
    own_terms = []
    other_means = []
    lows = {r[label]: r for r in stat_rows}
    order = sorted(stat_rows, key=lambda r: (r["lo"], r["hi"]))
    before_n, before_sum = 0, 0.0
    offsets = {}
    for r in order:
        offsets[r[label]] = (before_n, before_sum)
        before_n += r["n"]
        before_sum += r["total"]
    for name, r in lows.items():
        off_n, off_s = offsets[name]
        c_le = F.col("_count_le") - F.lit(off_n)
        s_le = F.col("_sum_le") - F.lit(off_s)
        inside = s * c_le - s_le + (F.lit(r["total"]) - s_le) - s * (F.lit(r["n"]) - c_le)
        own_terms.append((name, r["n"], inside))
        outside = F.when(s >= F.lit(r["hi"]), s * r["n"] - r["total"]).otherwise(r["total"] - s * r["n"])
        other_means.append((name, outside / F.lit(float(r["n"]))))
    a = F.lit(None).cast("double")
    n_own = F.lit(None).cast("long")
    for name, n, inside in own_terms:
        a = F.when(F.col(label) == name, inside / F.lit(float(max(n - 1, 1)))).otherwise(a)
        n_own = F.when(F.col(label) == name, F.lit(n)).otherwise(n_own)
    b = F.lit(None).cast("double")
    for name, mean_dist in other_means:
        candidate = F.when(F.col(label) != name, mean_dist)
        b = F.when(b.isNull(), candidate).when(candidate.isNull(), b).otherwise(F.least(b, candidate))
    denominator = F.greatest(F.col("_a"), F.col("_b"))
    sil = (F.when((F.col("_n_own") <= 1) | F.col("_b").isNull() | (denominator <= 0), F.lit(0.0))
           .otherwise((F.col("_b") - F.col("_a")) / denominator))
    return (ranked.withColumn("_a", a).withColumn("_b", b).withColumn("_n_own", n_own)
            .withColumn("silhouette", sil)
            .drop("_one", "_v", "_count_le", "_sum_le", "_a", "_b", "_n_own"))


def churn_silhouette(tiers: DataFrame) -> DataFrame:
    scored = cut_lineage(tiers.select("client_id", "tier", "churn_score"))
    per_client = silhouette_1d(scored, "churn_score", "tier", "client_id")
    return per_client.withColumn("tier_mean", F.avg("silhouette").over(Window.partitionBy("tier"))) \
        .select("client_id", "tier", "silhouette", "tier_mean")


def run_churn_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_silhouette(churn_tiers(load_clean_lines(spark, tables_dir)))


def davies_bouldin_1d(df: DataFrame, value: str, label: str) -> DataFrame:
    """Davies-Bouldin index of a labelling of one value: mean over clusters of
    the worst ``(s_i + s_j) / |c_i - c_j|``, s being the mean distance to the
    cluster's centroid.  Null with a single cluster."""
    centroids = df.groupBy(label).agg(F.avg(F.col(value).cast("double")).alias("c"))
    scatter = (df.join(F.broadcast(centroids), label)  # one row per cluster
               .groupBy(label).agg(F.first("c").alias("c"),
                                   F.avg(F.abs(F.col(value).cast("double") - F.col("c"))).alias("s")))
    rows = scatter.collect()  # one row per cluster
    k = len(rows)
    if k < 2:
        index = None
    else:
        worst = []
        for i in rows:
            ratios = [(i["s"] + j["s"]) / abs(i["c"] - j["c"]) if i["c"] != j["c"] else float("inf")
                      for j in rows if j[label] != i[label]]
            worst.append(max(ratios))
        index = sum(worst) / k
    spark = df.sparkSession
    return spark.createDataFrame([(index, k)], "davies_bouldin double, tiers int")


def run_churn_davies_bouldin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return davies_bouldin_1d(churn_tiers(load_clean_lines(spark, tables_dir)), "churn_score", "tier")


# As-of dates of the tier transitions: the first day of each quarter.
QUARTERS = [f"{year}-{month:02d}-01" for year in range(2019, 2025) for month in (1, 4, 7, 10)][1:]


def churn_tier_transitions(lines: DataFrame, dates: list[str] = QUARTERS) -> DataFrame:
    """Clients per churn tier on each date and the tier they had on the date before.

    Lines are aggregated once per client and period between dates; the scores
    of all dates come from those sums and are cut in the same jobs.
    """
    instants = F.array(*[as_of_literal(f"{d} 00:00:00") for d in dates])
    # Number of dates up to the sale: the first date after it.
    period = F.size(F.filter(instants, lambda t: t <= F.col("sale_time")))
    known = (lines.filter(F.col("client_id").isNotNull()).withColumn("period", period)
             .filter(F.col("period") < len(dates))
             .groupBy("client_id", "period").agg(F.max("sale_time").alias("last_sale"), F.count(F.lit(1)).alias("n"))
             .withColumn("at", F.explode(F.sequence(F.col("period"), F.lit(len(dates) - 1))))
             .groupBy("client_id", "at").agg(F.max("last_sale").alias("last_sale"), F.sum("n").alias("frequency"))
             .withColumn("recency", whole_days(F.col("last_sale"), F.get(instants, F.col("at")))))
    known = cut_lineage(known)
    oldest = known.groupBy("at").agg(F.max("recency").cast("double").alias("oldest"))
    scored = cut_lineage(churn_score(known.join(F.broadcast(oldest), "at"), F.col("oldest")))  # one row per date
    fitted = fit_kmeans_1d_groups(scored, "at", "churn_score", len(CHURN_TIERS))
    tiers = F.array(*[F.lit(t) for t in CHURN_TIERS])
    dated = scored.withColumn("tier", F.get(tiers, grouped_cluster(fitted, F.col("at"), F.col("churn_score"))))
    # A client known on one date is known on all later ones.
    before = F.lag("tier").over(Window.partitionBy("client_id").orderBy("at"))
    moves = (dated.withColumn("from_tier", before).filter(F.col("at") > 0)
             .groupBy("at", "from_tier", F.col("tier").alias("to_tier")).agg(F.count(F.lit(1)).alias("clients")))
    days = F.array(*[F.lit(d).cast("date") for d in dates])
    had_tier = F.sum("clients").over(Window.partitionBy("at", "from_tier"))
    return moves.select(
        F.get(days, F.col("at") - 1).alias("from_date"), F.get(days, F.col("at")).alias("to_date"),
        "from_tier", "to_tier", "clients", (100.0 * F.col("clients") / had_tier).alias("share_pct"))


def run_churn_tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients moving between churn tiers from quarter to quarter."""
    return churn_tier_transitions(load_clean_lines(spark, tables_dir))


def segment_figures(members: DataFrame, report: str, segment: str, score: str) -> DataFrame:
    """Size, mean score and confidence per segment, with the chart caption."""
    total = members.select(F.count(F.lit(1))).scalar()
    figures = members.groupBy(F.col(segment).alias("segment")).agg(
        F.count(F.lit(1)).alias("members"), F.avg(score).alias("mean_score"),
        F.avg("confidence").alias("mean_confidence"), F.min(score).alias("least"), F.max(score).alias("greatest"),
    ).withColumn("share_pct", 100.0 * F.col("members") / total)
    if report == "churn":
        caption = F.format_string(
            "%.2f%%\n%d clients\nAvg Churn: %.2f\nChurn Interval: %.2f - %.2f\nAvg Confidence: %.2f%%",
            "share_pct", "members", "mean_score", "least", "greatest", "mean_confidence")
    else:
        caption = F.format_string(f"%s\n%d {report}\nAvg RFM: %.2f\nConfidence: %.2f%%",
                                  "segment", "members", "mean_score", "mean_confidence")
    return figures.select(F.lit(report).alias("report"), "segment", "members", "share_pct", "mean_score",
                          "mean_confidence", caption.alias("caption"))


def run_segment_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the client, product and churn reports as sorted CSV (folders
    ``reports/<report>_segments`` of the work folder) and return the figures
    of every segment."""
    lines = load_clean_lines(spark, tables_dir)
    reports = [
        ("clients", cut_lineage(client_segments(lines)), "segment", "rfm_score", [F.desc("rfm_score"), "client_id"]),
        ("products", cut_lineage(product_segments(lines)), "segment", "rfm_score", [F.desc("rfm_score"), "product_id"]),
        ("churn", cut_lineage(churn_tiers(lines)), "tier", "churn_score", ["churn_score", "client_id"]),
    ]
    for report, members, _, _, order in reports:
        folder = report_folder(spark, lines, f"{report}_segments")
        if folder is None:
            raise RuntimeError("segment reports need a work folder (salescope.work.dir or spark.checkpoint.dir)")
        write_csv_report(members.orderBy(*order), folder)
    return reduce(DataFrame.unionByName, [segment_figures(members, report, segment, score)
                                          for report, members, segment, score, _ in reports])
