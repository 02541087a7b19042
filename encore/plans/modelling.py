"""Seller-performance classification: folds, splits, five model families,
grid search, hold-out scoring and evaluation.

The modelling frame is the labelled cohort with z-scored inputs, its fold
and its split.  It is checkpointed once (cutting the lineage of the ranking
jobs behind it) and every fit reads it.  Fits are distributed jobs; linear
models of all folds and costs share theirs, and other independent fits of a grid search are
submitted from a small pool of driver threads so that the cluster runs them
side by side.  Nothing but model parameters and metric rows reaches the
driver.

The inputs carry the label (invoice count times mean revenue is the
labelled quantity) and are scaled over the whole cohort, as the original
analysis did; accuracy here shows that the procedure works, not predictive
skill.
"""

from __future__ import annotations

import inspect
import math
import sys
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..operators import forests, models, neighbors
from ..operators.models import Candidate, fit_logistic_by_cost, fit_pairwise_svms, fit_svms_by_cost, voter_accuracies, with_features
from ..operators.neighbors import knn_votes, nearest_in_groups, votes_of
from ..operators.sampling import position_without_fold, split_by_position, \
    stratified_folds as assign_folds
from ..sources import storage
from ..session import cut_lineage, work_location
from .seller import (MODEL_INPUTS, cohort_of, export_extract, extract_csv_location, labelled_cohort,
                     read_extract, standardize, standardized_cohort, tenure_features_of)

INPUTS = ("z_total_invoices", "z_avg_revenue", "z_annual_revenue")
FAMILIES = ("svm", "logistic_regression", "decision_tree", "random_forest", "knn")
SEED = 42
FOLDS = 5
FIT_THREADS = 8
TASK_ROWS = 1 << 13  # cohort rows that one task of a fit reads; Spark would put a whole cohort of short rows in one
# The 18 candidates in grid order.
GRID = (
    [("svm", {"C": c, "kernel": k}) for c in (0.1, 1.0, 10.0) for k in ("linear", "rbf")]
    + [("logistic_regression", {"C": c}) for c in (0.1, 1.0, 10.0)]
    + [("decision_tree", {"max_depth": d}) for d in (None, 10, 20)]
    + [("random_forest", {"n_estimators": n}) for n in (50, 100, 200)]
    + [("knn", {"n_neighbors": k}) for k in (3, 5, 7)]
)
LEARNING_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)


def frame_from_extract(extract: DataFrame) -> DataFrame:
    """Features, cohort, labels, z-scores, folds and split from an employee extract."""
    cohort = standardize(labelled_cohort(cohort_of(tenure_features_of(extract))), MODEL_INPUTS)
    return with_folds_and_split(cohort)


def with_folds_and_split(standardized: DataFrame) -> DataFrame:
    cohort = cut_lineage(standardized.withColumn("label", F.col("performance_label_encoded")))
    folded = assign_folds(cohort, "employee_id", "label", FOLDS, SEED, keep_position=True)
    # folds and split share one seeded order, so the split follows from the
    # class position without a second ranking pass
    sizes = {r[0]: r[1] for r in cohort.groupBy("label").count().collect()}
    size = F.create_map(*[x for k, n in sizes.items() if k is not None for x in (F.lit(k), F.lit(n))])
    split = folded.withColumn("split", split_by_position(F.col("class_pos"), size[F.col("label")], 0.2))
    tasks = math.ceil(sum(sizes.values()) / TASK_ROWS)
    return cut_lineage(split.repartition(tasks, "employee_id") if tasks > 1 else split)


def modelling_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled, standardized cohort with ``label``, ``fold`` and ``split``, checkpointed."""
    return with_folds_and_split(standardized_cohort(spark, source_dir))


def stratified_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five shuffled folds keeping class proportions (seed 42)."""
    return modelling_frame(spark, source_dir).select("employee_id", "label", "fold")


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """80/10/10 train, validation and test, stratified by class (seed 42)."""
    return modelling_frame(spark, source_dir).select("employee_id", "label", "split")


def _candidate(family: str, params: dict) -> Candidate:
    return Candidate(family, dict(params), INPUTS, "label", SEED)


def _fit_predict(family: str, params: dict, train: DataFrame, test: DataFrame, parts: dict | None = None) -> DataFrame:
    return _candidate(family, params).fit(train, parts).predict(test)


def family_predictions(spark: SparkSession, source_dir: str, family: str, values, key: str,
                       out_col: str, out_type: str) -> DataFrame:
    frame = modelling_frame(spark, source_dir)
    train, test = frame.where(F.col("split") == "train"), frame.where(F.col("split") == "test")
    frames, parts = [], {}
    for v in values:
        lit = F.lit(v).cast(out_type)
        pred = _fit_predict(family, {key: v}, train, test, parts)
        frames.append(pred.select(lit.alias(out_col), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def logistic_regression_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multinomial logistic regression for C in 0.1, 1, 10: test-split predictions."""
    return family_predictions(spark, source_dir, "logistic_regression", (0.1, 1.0, 10.0), "C",
                              "c", "double")


def decision_tree_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gini trees of depth unlimited (NULL), 10 and 20: test-split predictions."""
    return family_predictions(spark, source_dir, "decision_tree", (None, 10, 20), "max_depth",
                              "max_depth", "int")


def random_forest_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forests of 50, 100 and 200 trees: test-split predictions."""
    return family_predictions(spark, source_dir, "random_forest", (50, 100, 200), "n_estimators",
                              "n_trees", "int")


def _svm(spark: SparkSession, source_dir: str, kernel: str) -> DataFrame:
    frame = with_features(modelling_frame(spark, source_dir), INPUTS).withColumn("_y", F.col("label").cast("double"))
    voters = fit_svms_by_cost(frame.where(F.col("split") == "train"), INPUTS, (0.1, 1.0, 10.0), kernel, SEED)
    frames = [frame.where(F.col("split") == "test").select(F.lit(c).alias("c"), "employee_id", F.col("label").cast("int").alias("label"),
                                                           voter.vote(INPUTS).alias("prediction"))
              for c, (voter,) in voters.items()]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def linear_svm_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-vs-one linear SVMs for C in 0.1, 1, 10: test-split votes."""
    return _svm(spark, source_dir, "linear")


def rbf_svm_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-vs-one Gaussian-kernel SVMs (random Fourier features) for C in 0.1, 1, 10."""
    return _svm(spark, source_dir, "rbf")


def knn_classify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cohort row classified by its k nearest training-split rows, k in 3, 5, 7."""
    frame = with_features(modelling_frame(spark, source_dir), INPUTS)
    train = frame.where(F.col("split") == "train").select(
        "employee_id", F.col("label").cast("double").alias("_train_label"), *INPUTS)
    queries = frame.select("employee_id", *INPUTS)
    info = frame.select("employee_id", "split", F.col("label").cast("int").alias("label"))
    votes = knn_votes(train, queries, (3, 5, 7), "employee_id", "_train_label", list(INPUTS))
    return info.join(votes, "employee_id", "inner").select(
        F.col("k").cast("int"), "employee_id", "split", "label", "prediction", "share_low",
        "share_average", "share_high")


def _accuracy(pred: DataFrame) -> float:
    row = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()
    return row[0] if row[0] is not None else 0.0


def svm_fold_accuracies(frame: DataFrame, kernel: str, costs, folds: int = FOLDS) -> dict[float, list[float]]:
    """For every C, the accuracy on each held-out fold of the one-vs-one SVM.

    The machines of all folds and all C are fitted together and scored in one pass.
    """
    data = with_features(frame, INPUTS).withColumn("_y", F.col("label").cast("double"))
    voters = fit_svms_by_cost(data, INPUTS, costs, kernel, SEED, groups=[F.col("fold") != f for f in range(folds)])
    return accuracies_by_cost(data, voters, folds)


def logistic_fold_accuracies(frame: DataFrame, costs, folds: int = FOLDS) -> dict[float, list[float]]:
    """:func:`svm_fold_accuracies` of the logistic regression."""
    data = with_features(frame, INPUTS).withColumn("_y", F.col("label").cast("double"))
    return accuracies_by_cost(data, fit_logistic_by_cost(data, INPUTS, costs, [F.col("fold") != f for f in range(folds)]), folds)


def accuracies_by_cost(data: DataFrame, voters: dict[float, list], folds: int) -> dict[float, list[float]]:
    """For every C, the accuracy on each held-out fold of the model fitted without that fold."""
    costs = list(voters)
    accs = voter_accuracies(data, INPUTS, [v for c in costs for v in voters[c]],
                            [F.col("fold") == f for _ in costs for f in range(folds)])
    return {c: accs[i * folds:(i + 1) * folds] for i, c in enumerate(costs)}


def knn_fold_accuracies(train: DataFrame, held: DataFrame, candidates) -> list[tuple]:
    """Accuracy of every k-NN candidate on the rows ``held``; see :func:`knn_group_accuracies`."""
    group = F.lit(0).alias("_group")
    return [(i, accs.get(0, 0.0)) for i, accs in
            knn_group_accuracies(train.select("*", group), held.select("*", group), candidates)]


def knn_group_accuracies(train: DataFrame, held: DataFrame, candidates) -> list[tuple[int, dict]]:
    """Accuracy of every k-NN candidate in each ``_group``, from a single neighbour search.

    The rows ``held`` of a group are classified by the rows ``train`` of the same group.
    """
    fit = with_features(train, INPUTS).select("_group", "employee_id", F.col("label").cast("double").alias("_y"), *INPUTS)
    queries = with_features(held, INPUTS)
    near = nearest_in_groups(fit, queries.select("_group", "employee_id", *INPUTS), max(k for _, k in candidates),
                             "employee_id", "_y", INPUTS)
    votes = votes_of(near, [k for _, k in candidates], ["_group", "employee_id"])
    scored = queries.select("_group", "employee_id", "label").join(votes, ["_group", "employee_id"])
    accs: dict[int, dict] = {}
    for r in scored.groupBy("k", "_group").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).collect():
        accs.setdefault(r["k"], {})[r["_group"]] = r["acc"]
    return [(i, accs.get(k, {})) for i, k in candidates]


def in_groups(frame: DataFrame, members: list) -> DataFrame:
    """Every row once for each condition in ``members`` that holds for it, with the condition's number as ``_group``."""
    numbers = F.array_compact(F.array(*[F.when(m, F.lit(g)) for g, m in enumerate(members)]))
    return frame.select("*", F.explode(numbers).alias("_group"))


def grid_scores(frame: DataFrame, grid=GRID, folds: int = FOLDS) -> list[tuple]:
    """Mean fold accuracy of every candidate: [(family, params_text, mean, order)].

    Independent fits are submitted from a pool of driver threads, so the
    cluster runs them side by side; the SVM candidates of one kernel and the
    logistic regressions fit all their folds together, and trees and forests
    of a fold share what they can.
    """
    svm: dict[str, dict] = {}
    for i, (fam, params) in enumerate(grid):
        if fam == "svm":
            svm.setdefault(params.get("kernel", "linear"), {})[params["C"]] = i
    jobs = [("svm", kernel, None) for kernel in svm]
    knn = [(i, params["n_neighbors"]) for i, (fam, params) in enumerate(grid) if fam == "knn"]
    logistic = {params["C"]: i for i, (fam, params) in enumerate(grid) if fam == "logistic_regression"}
    if logistic:
        jobs.append(("logistic_regression", None, None))
    for shared in ("random_forest", "decision_tree"):
        if own := [(i, params) for i, (fam, params) in enumerate(grid) if fam == shared]:
            jobs += [(shared, own, f) for f in range(folds)]
    if knn:
        jobs.append(("knn", None, None))

    def run(job):
        fam, params, f = job
        if fam == "knn":
            others = in_groups(frame, [F.col("fold") != f for f in range(folds)])
            return [(i, accs.get(f, 0.0)) for i, accs in
                    knn_group_accuracies(others, frame.withColumn("_group", F.col("fold")), knn) for f in range(folds)]
        if fam == "svm":
            by_cost = svm_fold_accuracies(frame, params, list(svm[params]), folds)
            return [(svm[params][c], acc) for c, accs in by_cost.items() for acc in accs]
        if fam == "logistic_regression":
            return [(logistic[c], acc) for c, accs in logistic_fold_accuracies(frame, list(logistic), folds).items() for acc in accs]
        train, held = frame.where(F.col("fold") != f), frame.where(F.col("fold") == f)
        parts: dict = {}
        return [(i, _accuracy(_fit_predict(fam, own, train, held, parts))) for i, own in params]

    frame = frame.cache()
    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        results = [r for batch in pool.map(run, jobs) for r in batch]
    sums: dict[int, list] = {}
    for i, acc in results:
        sums.setdefault(i, []).append(acc)
    return [(fam, _candidate(fam, params).params_text, sum(sums[i]) / len(sums[i]), i)
            for i, (fam, params) in enumerate(grid)]


# Columns that determine a modelling frame exactly; the z-scores follow from them
# (they are left out because their last bits depend on summation order).
FINGERPRINT_COLUMNS = ("employee_id", "label", "class_pos", "fold", "split", "total_invoices",
                       "avg_revenue", "annual_revenue")


def frame_fingerprint(frame: DataFrame) -> str:
    """Content hash of the modelling frame (order-independent), one small aggregate."""
    cols = [c for c in FINGERPRINT_COLUMNS if c in frame.columns]
    row = frame.agg(F.sum(F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")),
                    F.count(F.lit(1))).first()
    return storage.fingerprint(str(row[0]), str(row[1]), ",".join(cols), solver_settings())


def solver_settings() -> str:
    """All code and settings that fits depend on: results stored under others are not reused."""
    return repr(GRID) + "".join(inspect.getsource(m) for m in (models, forests, neighbors, sys.modules[__name__]))


def tuned_scores(frame: DataFrame) -> list[tuple]:
    """Grid scores, stored once per distinct modelling frame and reused afterwards.

    Tuning is the expensive step; its result table is written to the shared
    work folder under the frame's content hash, so every report built on the
    same cohort (hold-out scores, curves, importances) reads it instead of
    refitting the whole grid.
    """
    spark = frame.sparkSession
    path = work_location(spark, "modelling", frame_fingerprint(frame), "grid_scores")
    if storage.table_exists(spark, path):
        rows = storage.read_latest(spark, path).collect()
        return sorted(((r["family"], r["params"], r["mean_accuracy"], r["order"]) for r in rows),
                      key=lambda t: t[3])
    scores = grid_scores(frame, GRID)
    storage.write_version(spark.createDataFrame(
        scores, "family string, params string, mean_accuracy double, order int"), path)
    return scores


def best_of(scores: list[tuple]) -> dict[str, tuple]:
    """Per family the highest mean accuracy, the earliest in grid order on a tie."""
    best: dict[str, tuple] = {}
    for fam, text, mean, order in scores:
        if fam not in best or mean > best[fam][2]:
            best[fam] = (fam, text, mean, order)
    return best


def model_grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold accuracy of the 18 candidates, marking each family's best."""
    scores = tuned_scores(modelling_frame(spark, source_dir))
    best = best_of(scores)
    rows = [(fam, text, float(mean), best[fam][3] == order) for fam, text, mean, order in scores]
    return spark.createDataFrame(rows, "family string, params string, mean_accuracy double, is_best boolean")


def holdout_from(frame: DataFrame, best: dict) -> DataFrame:
    train, test = frame.where(F.col("split") == "train"), frame.where(F.col("split") == "test")
    frames = []
    for fam in FAMILIES:
        _, text, _, order = best[fam]
        params = GRID[order][1]
        pred = _fit_predict(fam, params, train, test)
        frames.append(pred.select(F.lit(fam).alias("family"), F.lit(text).alias("params"),
                                  "employee_id", "label", "prediction", "probability"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stored_holdout(frame: DataFrame) -> DataFrame:
    """Hold-out predictions of the tuned families, stored beside the grid scores."""
    spark = frame.sparkSession
    path = work_location(spark, "modelling", frame_fingerprint(frame), "holdout")
    if not storage.table_exists(spark, path):
        storage.write_version(holdout_from(frame, best_of(tuned_scores(frame))), path)
    return storage.read_latest(spark, path)


def holdout_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each family's best candidate refitted on the training split, predicting the test split."""
    return stored_holdout(modelling_frame(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actual against predicted class counts on the test split, per family."""
    return ev.confusion(holdout_predictions(spark, source_dir))


def weighted_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per family."""
    return ev.weighted_metrics(ev.confusion(holdout_predictions(spark, source_dir)))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy, macro and weighted rows."""
    return ev.classification_report(ev.confusion(holdout_predictions(spark, source_dir)))


def precision_recall_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision and recall of flagging High performers by predicted probability."""
    pred = holdout_predictions(spark, source_dir).where(F.col("probability").isNotNull())
    scored = pred.withColumn("score", F.element_at("probability", 3))
    return ev.precision_recall(scored, "score", 2)


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impurity-decrease importance of the three inputs for the refitted tree and forest."""
    frame = modelling_frame(spark, source_dir)
    best = best_of(tuned_scores(frame))
    train = frame.where(F.col("split") == "train")
    rows = []
    for fam in ("decision_tree", "random_forest"):
        params = next(p for f, p in GRID if f == fam and _candidate(f, p).params_text == best[fam][1])
        model = _candidate(fam, params).fit(train).fitted
        imp = model.featureImportances.toArray().tolist()
        total = sum(imp)
        for name, v in zip(INPUTS, imp):
            rows.append((fam, name, float(v / total) if total > 0 else 0.0))
    return spark.createDataFrame(rows, "family string, feature string, importance double")


def learning_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean training and validation accuracy of each family's best candidate at five
    training-set sizes, under five-fold cross-validation.

    The training rows of fold f at fraction q are, per class, the first
    floor(q * m) (at least one) of the m rows outside fold f, in the same
    seeded order that assigned the folds; a row's place in that order is a
    closed form of its class position, so no extra ranking job is needed.
    """
    frame = modelling_frame(spark, source_dir).cache()
    best = best_of(tuned_scores(frame))
    sizes = {(r["label"], r["fold"]): r["count"] for r in frame.groupBy("label", "fold").count().collect()}
    totals: dict = {}
    for (c, _), n in sizes.items():
        totals[c] = totals.get(c, 0) + n
    cells = [(f, frac) for f in range(FOLDS) for frac in LEARNING_FRACTIONS]

    def member(f, frac):
        keep = {c: max(1, int(math.floor(frac * (totals[c] - sizes.get((c, f), 0)) + 1e-9)))
                for c in totals}
        limit = F.create_map(*[x for c, n in keep.items() for x in (F.lit(c), F.lit(n))])
        rows = sum(min(keep[c], totals[c] - sizes.get((c, f), 0)) for c in keep)
        return (F.col("fold") != f) & (position_without_fold(F.col("class_pos"), f, FOLDS)
                                       < limit[F.col("label")]), rows

    def run_linear(fam, params):
        """All 25 cells of the SVM or logistic family as one block problem."""
        data = with_features(frame, INPUTS).withColumn("_y", F.col("label").cast("double"))
        members = [member(f, frac) for f, frac in cells]
        groups = [cond for cond, _ in members]
        if fam == "svm":
            voters = fit_pairwise_svms(data, INPUTS, params["C"], params.get("kernel", "linear"), SEED, groups=groups)
        else:
            voters = fit_logistic_by_cost(data, INPUTS, (params["C"],), groups)[params["C"]]
        on_train = voter_accuracies(data, INPUTS, voters, groups)
        on_held = voter_accuracies(data, INPUTS, voters, [F.col("fold") == f for f, _ in cells])
        return [(fam, frac, n, a, b) for (_, frac), (_, n), a, b in zip(cells, members, on_train, on_held)]

    def run_knn(params):
        """All 25 cells of the k-NN family as two neighbour searches."""
        members = [member(f, frac) for f, frac in cells]
        train = cut_lineage(in_groups(frame, [cond for cond, _ in members]))
        held = in_groups(frame, [F.col("fold") == f for f, _ in cells])
        (_, on_train), (_, on_held) = [knn_group_accuracies(train, asked, [(0, params["n_neighbors"])])[0] for asked in (train, held)]
        return [("knn", frac, members[g][1], on_train.get(g, 0.0), on_held.get(g, 0.0)) for g, (_, frac) in enumerate(cells)]

    def run_one(job):
        fam, params, cell = job
        if cell is None:
            return run_knn(params) if fam == "knn" else run_linear(fam, params)
        f, frac = cell
        cond, n = member(f, frac)
        train = frame.where(cond)
        model = _candidate(fam, params).fit(train)
        return [(fam, frac, n, _accuracy(model.predict(train)),
                 _accuracy(model.predict(frame.where(F.col("fold") == f))))]

    jobs = []
    for fam in FAMILIES:
        params = GRID[best[fam][3]][1]
        jobs += [(fam, params, None)] if fam in ("svm", "logistic_regression", "knn") else [(fam, params, cell) for cell in cells]

    with ThreadPoolExecutor(max_workers=FIT_THREADS) as pool:
        results = [r for batch in pool.map(run_one, jobs) for r in batch]
    agg: dict[tuple, list] = {}
    for fam, frac, n, ta, va in results:
        agg.setdefault((fam, frac), []).append((n, ta, va))
    rows = []
    for (fam, frac), vals in agg.items():
        k = len(vals)
        rows.append((fam, float(frac), sum(v[0] for v in vals) / k, sum(v[1] for v in vals) / k,
                     sum(v[2] for v in vals) / k))
    return spark.createDataFrame(rows, "family string, train_fraction double, train_rows double, "
                                       "train_accuracy double, validation_accuracy double")


def seller_performance_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole modelling job, starting from the extract CSV files.

    Exports the extract, reads it back with its fixed schema, derives
    features, cohort, labels and z-scores, tunes each family by five-fold
    cross-validation, refits the best candidates on the training split and
    scores the test split.  Every run tunes and refits; no stored score is used.
    """
    path = extract_csv_location(spark, source_dir)
    export_extract(spark, source_dir, path)
    frame = frame_from_extract(read_extract(spark, path))
    best = best_of(grid_scores(frame, GRID))
    metrics = ev.weighted_metrics(ev.confusion(cut_lineage(holdout_from(frame, best))))
    params = spark.createDataFrame([(fam, best[fam][1]) for fam in FAMILIES],
                                   "family string, best_params string")
    return params.join(metrics, "family", "inner").select(
        "family", "best_params", "accuracy", "precision", "recall", "f1")
