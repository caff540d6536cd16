"""University admission: logistic regression on two exam scores.

The original program scales both scores, runs ten logistic gradient steps,
reports the share of misclassified applicants and decides two applicants.
These jobs run that fit over the ``applicants`` table, score with a stored
model, compare with the converged optimum, split reproducibly, refit monthly
and check the model on held-out applicants.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablefit.operators.gradient import persisted
from tablefit.functions.times import utc_instant, utc_month_start
from tablefit.functions.vectors import all_finite, dot, sigmoid
from tablefit.operators.features import random_split, split_side
from tablefit.operators.fitting import error_rate, fit_logistic_scaled
from tablefit.operators.gradient import DescentSettings, Params
from tablefit.operators.models import LogisticModel
from tablefit.operators.scaling import Scaler, fit_scaler
from tablefit.operators.steplog import StepLog
from tablefit.session import rows_fingerprint, state_folder
from tablefit.sources.tables import read_table

EXAMS = ("exam1", "exam2")
# Settings of the admission program: 10 steps of 0.5 from zero weights.
ADMISSION_SETTINGS = DescentSettings(iterations=10, step=0.5, loss="logistic")
# A stored admission model in scaled units with its scaling statistics.
STORED_ADMISSION_MODEL = LogisticModel(Params(1.2, (3.0, 2.8)), Scaler((62.0, 64.0), (17.0, 16.0)))
# The split used by the holdout job and the split report.
SPLIT_FRACTION = 0.7
SPLIT_SEED = 42
# Statistics of the stored scaler come from applications before this instant.
SCALER_CUTOFF = "2026-07-01 00:00:00"
# Applications before this instant train the model whose cutoffs later ones judge.
TRADEOFF_CUTOFF = "2026-10-01 00:00:00"
PROBABILITY_RANGES = 1 << 14


def labelled_applicants(applicants: DataFrame) -> DataFrame:
    """Distinct rows with both scores known and a 0/1 admission label."""
    return applicants.where(all_finite(EXAMS) & F.col("admitted").isin(0, 1)).dropDuplicates()


def fit_admission(rows: DataFrame, settings: DescentSettings = ADMISSION_SETTINGS, **kw):
    return fit_logistic_scaled(rows, list(EXAMS), "admitted", settings, **kw)


def admission_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten scaled logistic steps; training error and two sample decisions."""
    fit = fit_admission(labelled_applicants(read_table(spark, data_dir, "applicants")))
    m = fit.model
    row = (
        m.params.intercept,
        m.params.weights[0],
        m.params.weights[1],
        fit.error_rate,
        m.probability_value([85.0, 45.0]),
        m.probability_value([25.0, 45.0]),
        m.decision_value([85.0, 45.0]),
        m.decision_value([25.0, 45.0]),
        fit.n_rows,
    )
    return spark.createDataFrame(
        [row],
        "intercept DOUBLE, w_exam1 DOUBLE, w_exam2 DOUBLE, error_rate DOUBLE, p_85_45 DOUBLE, p_25_45 DOUBLE, "
        "admit_85_45 INT, admit_25_45 INT, n_rows BIGINT",
    )


def admission_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-model probability for every applicant row; null without both scores."""
    a = read_table(spark, data_dir, "applicants")
    return a.select("applicant_id", STORED_ADMISSION_MODEL.probability(list(EXAMS)).alias("probability"))


def admission_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored-model admit (1) or reject (0) for every applicant row."""
    a = read_table(spark, data_dir, "applicants")
    return a.select("applicant_id", STORED_ADMISSION_MODEL.decision(list(EXAMS)).alias("decision"))


def admission_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled applicants whose stored-model decision is wrong."""
    rows = labelled_applicants(read_table(spark, data_dir, "applicants"))
    return error_rate(rows, STORED_ADMISSION_MODEL.decision(list(EXAMS)), "admitted")


def standardize_applicants_with_stats(applicants: DataFrame) -> tuple[DataFrame, Scaler]:
    """Scaled exam scores (population deviation) and the fitted statistics."""
    rows = applicants.where(all_finite(EXAMS)).dropDuplicates()
    scaler = fit_scaler(rows, list(EXAMS)).features
    z1, z2 = scaler.scale(list(EXAMS))
    return rows.select("applicant_id", "admitted", z1.alias("z_exam1"), z2.alias("z_exam2")), scaler


def standardize_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_applicants_with_stats(read_table(spark, data_dir, "applicants"))[0]


def apply_stored_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling on applications before July, apply it unchanged to later ones."""
    a = read_table(spark, data_dir, "applicants").dropDuplicates()
    cutoff = utc_instant(SCALER_CUTOFF)
    fit_rows = a.where((F.col("applied_at") < cutoff) & all_finite(EXAMS))
    scaler = fit_scaler(fit_rows, list(EXAMS)).features
    z1, z2 = scaler.scale(list(EXAMS))
    return a.where(F.col("applied_at") >= cutoff).select("applicant_id", z1.alias("z_exam1"), z2.alias("z_exam2"))


def seeded_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant goes to train (about 70%) or test by a seeded hash of its id."""
    ids = read_table(spark, data_dir, "applicants").select("applicant_id").distinct()
    return ids.select("applicant_id", split_side(SPLIT_FRACTION, SPLIT_SEED, ["applicant_id"]).alias("side"))


def admission_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the seeded 70% of applicants; error rate on the other 30%."""
    rows = labelled_applicants(read_table(spark, data_dir, "applicants"))
    train, test = random_split(rows, SPLIT_FRACTION, SPLIT_SEED, ["applicant_id"])
    fit = fit_admission(train)
    held = error_rate(test, fit.model.decision(list(EXAMS)), "admitted")
    return held.select(
        F.lit(fit.n_rows).cast("bigint").alias("n_train"),
        F.col("n_rows").alias("n_test"),
        F.lit(fit.error_rate).alias("train_error_rate"),
        "error_rate",
    )


def fit_logistic_minibatch(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Admission fit where each step uses a fresh seeded fraction of applicants."""
    rows = labelled_applicants(read_table(spark, data_dir, "applicants"))
    settings = DescentSettings(
        iterations=ADMISSION_SETTINGS.iterations, step=ADMISSION_SETTINGS.step, loss="logistic", fraction=fraction, seed=seed
    )
    fit = fit_admission(rows, settings, key_cols=["applicant_id"])
    p = fit.model.params
    return spark.createDataFrame(
        [(fraction, p.intercept, p.weights[0], p.weights[1], fit.error_rate, fit.n_rows)],
        "fraction DOUBLE, intercept DOUBLE, w_exam1 DOUBLE, w_exam2 DOUBLE, error_rate DOUBLE, n_rows BIGINT",
    )


def admission_converged_model(spark: SparkSession, data_dir: str, tol: float = 1e-10, max_iter: int = 100) -> DataFrame:
    """The unpenalised logistic optimum by Newton's method on scaled scores.

    Each Newton step is one aggregation of the gradient and the 3 x 3
    Hessian; only those numbers reach the driver.  Separable classes have no
    finite optimum and fail the job.
    """
    rows = labelled_applicants(read_table(spark, data_dir, "applicants"))
    stats = fit_scaler(rows, list(EXAMS))
    zs = stats.features.scale(list(EXAMS))
    train = rows.select(*[z.alias(f"z{i}") for i, z in enumerate(zs)], F.col("admitted").cast("double").alias("y")).transform(persisted)
    try:
        theta = np.zeros(3)
        cols = [F.lit(1.0), F.col("z0"), F.col("z1")]
        for _ in range(max_iter):
            m = dot(["z0", "z1"], theta[1:], theta[0])
            p = sigmoid(m)
            aggs = [F.sum((p - F.col("y")) * c) for c in cols]
            aggs += [F.sum(p * (1 - p) * cols[i] * cols[j]) for i in range(3) for j in range(i, 3)]
            r = train.agg(*aggs).first()
            g = np.array(r[:3], float) / stats.n
            h = np.zeros((3, 3))
            pos = 3
            for i in range(3):
                for j in range(i, 3):
                    h[i, j] = h[j, i] = float(r[pos]) / stats.n
                    pos += 1
            if np.abs(theta).max() > 1e6 or np.linalg.cond(h) > 1e14:
                raise ValueError("the classes are separable: the logistic loss has no finite optimum")
            delta = np.linalg.solve(h, g)
            theta = theta - delta
            if np.abs(delta).max() < tol:
                break
        else:
            raise RuntimeError(f"no optimum within {max_iter} Newton steps")
        m = dot(["z0", "z1"], theta[1:], theta[0])
        loss = F.avg(F.when(m > 0, m + F.log1p(F.exp(-m))).otherwise(F.log1p(F.exp(m))) - F.col("y") * m)
        log_loss = float(train.agg(loss).first()[0])
    finally:
        train.unpersist()
    return spark.createDataFrame(
        [(float(theta[0]), float(theta[1]), float(theta[2]), log_loss, stats.n)],
        "intercept DOUBLE, w_exam1 DOUBLE, w_exam2 DOUBLE, log_loss DOUBLE, n_rows BIGINT",
    )


def ranking_quality(scored: DataFrame) -> float | None:
    """Share of (admitted, rejected) pairs in which the admitted one has the higher ``p``; ties count half.

    ``scored`` has one row for each distinct ``p`` with its numbers of ``admitted``
    and ``rejected``.  Rows are ranked within narrow ranges of ``p``, and only the
    ranges' totals are ranked among themselves.
    """
    ranges = scored.withColumn("range", F.floor(F.col("p") * PROBABILITY_RANGES))
    before = Window.partitionBy("range").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("rejected").over(before), F.lit(0)) + F.col("rejected") / 2
    totals = ranges.withColumn("lower", lower).groupBy("range").agg(
        F.sum("admitted").alias("admitted"), F.sum("rejected").alias("rejected"), F.sum(F.col("admitted") * F.col("lower")).alias("pairs")
    )
    rows = totals.orderBy("range").collect()
    admitted, rejected, pairs = (np.array([float(r[c]) for r in rows]) for c in ("admitted", "rejected", "pairs"))
    every = admitted.sum() * rejected.sum()
    return float((pairs + admitted * (np.cumsum(rejected) - rejected)).sum() / every) if every else None


def admission_cutoff_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong admissions and wrong rejections of later applicants at 99 probability cutoffs.

    The model and its scaling come from applications before the cutoff date only.
    """
    rows = labelled_applicants(read_table(spark, data_dir, "applicants"))
    early = F.col("applied_at") < utc_instant(TRADEOFF_CUTOFF)
    model = fit_admission(rows.where(early)).model
    tested = rows.where(~early).select(model.probability(list(EXAMS)).alias("p"), "admitted")
    scored = tested.groupBy("p").agg(
        F.sum(F.col("admitted").cast("long")).alias("admitted"), F.sum(1 - F.col("admitted").cast("long")).alias("rejected")
    )
    scored = persisted(scored)
    try:
        # How many cutoffs a probability reaches; the comparisons settle what rounding leaves open.
        near = F.floor(F.col("p") * 100)
        reached = near + (F.col("p") >= (near + 1) / 100).cast("long") - (F.col("p") < near / 100).cast("long")
        counts = np.zeros((101, 2), np.int64)
        for r in scored.groupBy(reached.alias("i")).agg(F.sum("admitted").alias("a"), F.sum("rejected").alias("r")).collect():
            counts[r["i"]] = r["a"], r["r"]
        auc = ranking_quality(scored)
    finally:
        scored.unpersist()
    out = []
    for i in range(1, 100):
        right, wrong = (int(n) for n in counts[i:].sum(axis=0))
        out.append((i / 100, right + wrong, wrong, int(counts[:i, 0].sum()), auc))
    return spark.createDataFrame(
        out, "cutoff DOUBLE, n_admitted BIGINT, n_wrongly_admitted BIGINT, n_wrongly_rejected BIGINT, auc DOUBLE"
    )


def monthly_admission_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One admission model per calendar month, fitted on all rows up to its end.

    All months train together: every pass carries, for each month, sums over
    the rows up to that month scaled with that month's statistics, so the
    whole job is one statistics pass, ten step passes and one error pass,
    however many months there are.  The models of all months are stored
    after every step, so a rerun over the same input continues after the last
    stored step instead of refitting.
    """
    applicants = read_table(spark, data_dir, "applicants")
    # Every month with any applicants row gets a model, even one whose rows are unusable.
    months = sorted(r[0] for r in applicants.select(utc_month_start("applied_at")).distinct().collect() if r[0] is not None)
    if not months:
        return spark.createDataFrame([], _MONTHLY_SCHEMA)
    rows = labelled_applicants(applicants).withColumn("month_start", utc_month_start("applied_at"))
    by_month = {
        r["month_start"]: r
        for r in rows.groupBy("month_start")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(x).alias(f"mean_{x}") for x in EXAMS],
            *[F.var_pop(x).alias(f"var_{x}") for x in EXAMS],
        )
        .collect()
    }
    # Merge per-month counts, means and variances into running statistics.
    scalers, counts = [], []
    n, mean, m2 = 0, np.zeros(2), np.zeros(2)
    for month in months:
        r = by_month.get(month)
        if r is not None:
            nb = r["n"]
            mb = np.array([r[f"mean_{x}"] for x in EXAMS], float)
            m2b = np.array([r[f"var_{x}"] for x in EXAMS], float) * nb
            delta = mb - mean
            tot = n + nb
            mean = mean + delta * nb / tot
            m2 = m2 + m2b + delta**2 * n * nb / tot
            n = tot
        counts.append(n)
        scalers.append(Scaler(tuple(mean), tuple(float(np.sqrt(v / n)) if n else 0.0 for v in m2)))
    k = len(months)
    theta = np.tile([ADMISSION_SETTINGS.intercept, 0.0, 0.0], (k, 1))
    start = 1
    train = rows.select("month_start", *EXAMS, F.col("admitted").cast("double").alias("y")).transform(persisted)
    log = StepLog(spark, state_folder(spark, "monthly_admission_refit", rows_fingerprint(train), [str(m) for m in months]))
    saved = log.latest()
    if saved is not None:
        start, theta = saved[0] + 1, np.asarray(saved[1]["theta"], float)
    try:
        for t in range(start, ADMISSION_SETTINGS.iterations + 1):
            aggs = []
            for i, month in enumerate(months):
                inside = F.col("month_start") <= F.lit(month)
                z = scalers[i].scale(list(EXAMS))
                r = sigmoid(dot(z, theta[i, 1:], theta[i, 0])) - F.col("y")
                aggs += [F.sum(F.when(inside, r)), *[F.sum(F.when(inside, r * zj)) for zj in z]]
            vals = np.array(train.agg(*aggs).first(), dtype=float).reshape(k, 3)
            eta = ADMISSION_SETTINGS.step / np.sqrt(t)
            theta = theta - eta * vals / np.maximum(np.asarray(counts, float), 1.0)[:, None]
            log.save(t, {"theta": theta.tolist()})
        wrong_aggs = []
        for i, month in enumerate(months):
            inside = F.col("month_start") <= F.lit(month)
            m = dot(scalers[i].scale(list(EXAMS)), theta[i, 1:], theta[i, 0])
            wrong_aggs.append(F.sum(F.when(inside, ((m >= 0).cast("double") != F.col("y")).cast("long"))))
        wrong = train.agg(*wrong_aggs).first()
    finally:
        train.unpersist()
    # A month with no usable rows up to its end has no model.
    out = [
        (months[i], counts[i], float(theta[i, 0]), float(theta[i, 1]), float(theta[i, 2]), float(wrong[i] or 0) / counts[i])
        if counts[i]
        else (months[i], 0, None, None, None, None)
        for i in range(k)
    ]
    return spark.createDataFrame(out, _MONTHLY_SCHEMA)


_MONTHLY_SCHEMA = "month_start DATE, n_rows BIGINT, intercept DOUBLE, w_exam1 DOUBLE, w_exam2 DOUBLE, error_rate DOUBLE"


# DuckDB statements that state what the stored-model and split jobs return,
# over tables registered under their own names.  The margin of the stored
# model is 1.2 + 3.0 (exam1 - 62) / 17 + 2.8 (exam2 - 64) / 16.
STORED_MARGIN_SQL = "(1.2 + 3.0 * ((exam1 - 62.0) / 17.0) + 2.8 * ((exam2 - 64.0) / 16.0))"

ADMISSION_PROBABILITIES_SQL = f"""
SELECT applicant_id,
       CASE WHEN exam1 IS NULL OR exam2 IS NULL THEN NULL
            ELSE 1.0 / (1.0 + exp(-{STORED_MARGIN_SQL})) END AS probability
FROM applicants
"""

ADMISSION_DECISIONS_SQL = f"""
SELECT applicant_id,
       CASE WHEN exam1 IS NULL OR exam2 IS NULL THEN NULL
            WHEN {STORED_MARGIN_SQL} >= 0 THEN 1 ELSE 0 END AS decision
FROM applicants
"""

ADMISSION_ERROR_RATE_SQL = f"""
WITH r AS (
  SELECT DISTINCT * FROM applicants
  WHERE exam1 IS NOT NULL AND exam2 IS NOT NULL AND isfinite(exam1) AND isfinite(exam2) AND admitted IN (0, 1)
), d AS (
  SELECT admitted, CASE WHEN {STORED_MARGIN_SQL} >= 0 THEN 1 ELSE 0 END AS decision FROM r
)
SELECT count(*)::BIGINT AS n_rows,
       coalesce(sum(CASE WHEN decision <> admitted THEN 1 ELSE 0 END), 0)::BIGINT AS n_wrong,
       CASE WHEN count(*) > 0 THEN sum(CASE WHEN decision <> admitted THEN 1 ELSE 0 END) / count(*) END AS error_rate
FROM d
"""

STANDARDIZE_APPLICANTS_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM applicants
  WHERE exam1 IS NOT NULL AND exam2 IS NOT NULL AND isfinite(exam1) AND isfinite(exam2)
), s AS (
  SELECT avg(exam1) AS m1, stddev_pop(exam1) AS s1, avg(exam2) AS m2, stddev_pop(exam2) AS s2 FROM r
)
SELECT applicant_id, admitted,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (exam1 - m1) / s1 END AS z_exam1,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (exam2 - m2) / s2 END AS z_exam2
FROM r, s
"""

# The side of an applicant: the first 8 hex digits of md5('42:<id>') over 2^32, train when <= 0.7.
SEEDED_RANDOM_SPLIT_SQL = """
SELECT applicant_id,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(applicant_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 <= 0.7
            THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT applicant_id FROM applicants)
"""
