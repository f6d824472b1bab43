"""Model jobs: training table, splits, balancing, tuning, training and scoring.

The search tries 50 settings of up to 1,000 trees in 5 folds each, which takes
many hours; it is run when the model is to be tuned anew. Until then the daily
jobs fit one small setting, DAILY_SETTING.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipflow.operators import features as fe
from shipflow.operators import sampling, training
from shipflow.operators.delay_drivers import delay_drivers
from shipflow.operators.drift import drift_report
from shipflow.operators.track_record import TRACKED
from shipflow.operators.track_record import track_record_features as track_record
from shipflow.plans import inputs
from shipflow.schema import SHIPPING_MODES
from shipflow.session import folder_key, materialize, work_path
from shipflow.sources.tables import read_scoring_requests

DAILY_SETTING = training.TreeSetting(trees=8, depth=5, learning_rate=0.3, subsample=0.5, colsample=0.3)
SEED = 42


def _extract(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    star = inputs.star(spark, data_dir)
    rates = fe.market_delay_rate(star["fact_shipments"], star["dim_market"])
    return star, fe.feature_extract(star, rates)


def market_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, the share of labelled shipments that were late."""
    star = inputs.star(spark, data_dir)
    return fe.market_delay_rate(star["fact_shipments"], star["dim_market"])


def feature_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows joined to their dimensions and market rate: the 23-column extract."""
    return _extract(spark, data_dir)[1]


def _value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled rows with all their features, joined once per version of the inputs and stored."""
    folder = inputs.stage_folder(
        spark,
        "value_features",
        data_dir,
        ["delivery_raw", "weather_responses"],
        lambda: {"rows": fe.value_features(_extract(spark, data_dir)[1])},
    )
    return spark.read.parquet(f"{folder}/rows")


def value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend, value, discount and price-ratio features and temperature flags, imputed."""
    return _value_features(spark, data_dir).select(
        "extract_file",
        "line_no",
        "is_delayed",
        "is_weekend",
        "total_value",
        "effective_discount",
        "price_ratio_vs_total",
        "temp",
        "humidity",
        "is_hot",
        "is_cold",
    )


def find_delay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of up to three traits, with how much more often they run late than their parts."""
    return delay_drivers(_value_features(spark, data_dir))


def track_record_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rates of each line's customer, product, market and destination as known when it was ordered."""
    return track_record(inputs.cleaned(spark, data_dir))


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and dropped dummy values of the five text features."""
    return fe.one_hot_vocabulary(_value_features(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of each target class in the training table."""
    counts = _value_features(spark, data_dir).groupBy("is_delayed").agg(F.count(F.lit(1)).alias("rows"))
    # At most two rows: the total is a window over the tiny count table.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("is_delayed", "rows", (F.lit(100.0) * F.col("rows") / total).alias("percent"))


def _dataset(spark: SparkSession, data_dir: str) -> tuple[DataFrame, fe.Vocabulary]:
    vf = _value_features(spark, data_dir)
    vocab = fe.fit_vocabulary(vf)
    return fe.one_hot(vf, vocab).drop("order_date"), vocab


def build_ml_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table: features, imputation, flags, clean target and dummies."""
    return _dataset(spark, data_dir)[0]


def export_ml_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table as a headered CSV and read it back."""
    dataset = _dataset(spark, data_dir)[0]
    path = work_path(spark, "exports", f"ml_dataset_csv-{folder_key(data_dir)}")
    dataset.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    return spark.read.schema(dataset.schema).option("header", True).option("escape", '"').csv(path)


def _model_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, fe.Vocabulary]:
    dataset, vocab = _dataset(spark, data_dir)
    rows = training.with_features(fe.model_features(dataset))
    return rows.select("extract_file", "line_no", "is_delayed", "features"), vocab


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, fe.Vocabulary]:
    rows, vocab = _model_rows(spark, data_dir)
    return sampling.stratified_split(rows, test_share=0.3, seed=SEED), vocab


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row's side, 'train' or 'test', 70/30 per class, seeded."""
    return _split(spark, data_dir)[0].select("extract_file", "line_no", "is_delayed", "side")


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir)[0].filter(F.col("side") == "train").drop("side")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows and weight per class."""
    return sampling.class_weights(_train_rows(spark, data_dir))


def minority_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus synthetic minority rows, classes equal."""
    return training.balance(materialize(_train_rows(spark, data_dir), "train_rows"), SEED)


def cross_validated_f1(
    spark: SparkSession, data_dir: str, setting: training.TreeSetting = DAILY_SETTING, folds: int = 5
) -> DataFrame:
    """F1 of the delayed class per stratified fold for one setting."""
    return training.cross_validated_f1(_train_rows(spark, data_dir), setting, folds=folds, seed=SEED)


def random_search_tuning(spark: SparkSession, data_dir: str, trials: int = 50, folds: int = 5) -> DataFrame:
    """Sampled grid settings scored by cross-validated F1; the best is refit and recorded."""
    train = materialize(_train_rows(spark, data_dir), "train_rows")
    table, best = training.random_search(train, trials, folds, SEED)
    model = training.fit(materialize(training.balance(train, SEED), "balanced"), best, SEED)
    path = work_path(spark, "models", f"tuned-{folder_key(data_dir)}")
    training.save_model(model, path, {}, best)
    return table


def train_gbt_classifier(spark: SparkSession, data_dir: str, setting: training.TreeSetting = DAILY_SETTING) -> DataFrame:
    """Weighted boosted trees fit on the training side; scores of the test side."""
    split, vocab = _split(spark, data_dir)
    split = materialize(split, "split")
    train = sampling.with_class_weight(split.filter(F.col("side") == "train"))
    model = training.fit(train, setting, SEED, weight_col="weight")
    training.save_model(model, work_path(spark, "models", f"gbt_weighted-{folder_key(data_dir)}"), vocab.values, setting)
    scored = training.predict(model, split.filter(F.col("side") == "test"))
    return scored.select("extract_file", "line_no", "is_delayed", "prob_delayed", "prediction")


def _model_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, "models", f"delay_model-{folder_key(data_dir)}")


def train_delay_model(
    spark: SparkSession, data_dir: str, trials: int = 50, folds: int = 5, setting: training.TreeSetting | None = None
) -> DataFrame:
    """Split, balance the training side, tune, refit, save, and report test metrics.

    With a setting given there is no search, and that setting is fitted.
    """
    split, vocab = _split(spark, data_dir)
    split = materialize(split, "split")
    train = split.filter(F.col("side") == "train").drop("side")
    test = split.filter(F.col("side") == "test").drop("side")
    path = _model_path(spark, data_dir)
    if setting is None:
        tried, setting = training.random_search(train, trials, folds, SEED)
        tried.coalesce(1).write.mode("overwrite").parquet(f"{path}/trials")
    model = training.fit(materialize(training.balance(train, SEED), "balanced"), setting, SEED)
    training.save_model(model, path, vocab.values, setting)
    scored = training.predict(model, test).withColumn("y", F.col("is_delayed")).withColumn("p", F.col("prob_delayed"))
    m = training.classification_metrics(scored).first()
    auc = training.roc_auc(scored).first()
    sizes = split.agg(
        F.count_if(F.col("side") == "train").alias("train_rows"),
        F.count_if(F.col("side") == "test").alias("test_rows"),
        F.count_if((F.col("side") == "test") & (F.col("is_delayed") == 0)).alias("test_on_time"),
        F.count_if((F.col("side") == "test") & (F.col("is_delayed") == 1)).alias("test_delayed"),
    ).first()
    report = [
        ("train_rows", float(sizes["train_rows"])),
        ("test_rows", float(sizes["test_rows"])),
        ("test_on_time", float(sizes["test_on_time"])),
        ("test_delayed", float(sizes["test_delayed"])),
        ("accuracy", m["accuracy"]),
        ("f1_delayed", m["f1_delayed"]),
        ("roc_auc", auc["roc_auc"]),
        ("rmse_probability", m["rmse_probability"]),
    ]
    out = spark.createDataFrame(report, "metric string, value double")
    out.coalesce(1).write.mode("overwrite").parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/report")


def _saved_model(spark: SparkSession, data_dir: str):
    """The data folder's model; the first time, one of the daily setting is fitted and saved."""
    path = _model_path(spark, data_dir)
    if not training.model_saved(spark, path):
        train_delay_model(spark, data_dir, setting=DAILY_SETTING)
    return training.load_model(spark, path)


def feature_importance(spark: SparkSession, data_dir: str, top_k: int | None = None) -> DataFrame:
    """The twelve model features ranked by importance in the saved model."""
    model, meta = _saved_model(spark, data_dir)
    return training.feature_importance(spark, model, meta["features"], top_k)


def request_validity():
    """The scoring form's bounds; shipping_mode must match a mode name exactly."""
    ok = (
        F.col("sales").between(1, 1e9)
        & F.col("order_item_quantity").between(1, 1000)
        & (F.col("order_item_product_price") >= 1)
        & F.col("discount_pct").between(0, 100)
        & F.col("profit_per_order").isNotNull()
        & F.col("shipping_mode").isin(*SHIPPING_MODES)
    )
    return F.coalesce(ok, F.lit(False))


def request_features(requests: DataFrame, vocabulary: dict) -> DataFrame:
    """The twelve model features of scoring requests, built as in training.

    The discount rate is the percentage / 100. Without a planned date, day
    and month are 1; without a profit ratio, it is profit / (sales + 1e-5).
    Mode dummies follow the training vocabulary.
    """
    df = requests.withColumns(
        {
            "order_item_quantity": F.col("order_item_quantity").cast("double"),
            "order_item_discount_rate": F.col("discount_pct") / 100.0,
            "order_item_profit_ratio": F.coalesce(
                F.col("order_item_profit_ratio"), F.col("profit_per_order") / (F.col("sales") + F.lit(fe.EPSILON))
            ),
            "order_day": F.coalesce(F.dayofmonth("order_date"), F.lit(1)),
            "order_month": F.coalesce(F.month("order_date"), F.lit(1)),
        }
    ).withColumns(
        {
            "profit_per_quantity": F.try_divide(F.col("profit_per_order"), F.col("order_item_quantity")),
            "effective_discount": F.col("order_item_discount_rate") * F.col("order_item_quantity"),
        }
    )
    modes = vocabulary.get("shipping_mode", [])
    df = df.withColumns({f"shipping_mode_{m}": F.coalesce((F.col("shipping_mode") == F.lit(m)).cast("int"), F.lit(0)) for m in modes})
    return training.with_features(fe.model_features(df))


def score_delivery_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score submitted requests with the saved model; invalid requests get NULLs."""
    model, meta = _saved_model(spark, data_dir)
    requests = read_scoring_requests(spark, data_dir).withColumn("valid", request_validity())
    scored = training.predict(model, request_features(requests, meta["vocabulary"]))
    valid = F.col("valid")
    out = scored.select(
        "request_id",
        "valid",
        F.when(valid, F.col("prob_delayed")).alias("prob_delayed"),
        F.when(valid, F.col("prediction")).cast("int").alias("predicted"),
        F.when(valid, F.when(F.col("prediction") == 1, "Delayed").otherwise("On Time")).alias("risk_label"),
    )
    path = work_path(spark, "scores", f"requests-{folder_key(data_dir)}")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def compare_shipping_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each valid request is to be late under each shipping mode, all else as submitted."""
    model, meta = _saved_model(spark, data_dir)
    requests = read_scoring_requests(spark, data_dir).filter(request_validity())
    modes = F.explode(F.array(*[F.lit(mode) for mode in SHIPPING_MODES]))
    each = requests.withColumnRenamed("shipping_mode", "submitted_mode").withColumn("shipping_mode", modes)
    scored = training.predict(model, request_features(each, meta["vocabulary"]))
    place = Window.partitionBy("request_id").orderBy("prob_delayed", "shipping_mode")
    submitted = (F.col("shipping_mode") == F.col("submitted_mode")).alias("submitted")
    return scored.select("request_id", "shipping_mode", submitted, "prob_delayed", F.row_number().over(place).alias("mode_rank"))


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the valid requests have drifted from the training rows, feature by feature."""
    requests = read_scoring_requests(spark, data_dir).filter(request_validity())
    requests = requests.withColumn("order_item_discount_rate", F.col("discount_pct") / 100)
    numbers = ["sales", "profit_per_order", "order_item_quantity", "order_item_discount_rate"]
    return drift_report(_value_features(spark, data_dir), requests, numbers, ["shipping_mode"])


def backtest_delay_model(spark: SparkSession, data_dir: str, setting: training.TreeSetting = DAILY_SETTING) -> DataFrame:
    """Each quarter scored by a model that was fitted on everything earlier."""
    rows = _value_features(spark, data_dir)
    # Straight from the text: a vocabulary fitted on all rows would know the future.
    modes = [c.removeprefix("shipping_mode_") for c in fe.MODEL_FEATURES if c.startswith("shipping_mode_")]
    rows = rows.withColumns({f"shipping_mode_{m}": F.coalesce((F.col("shipping_mode") == m).cast("int"), F.lit(0)) for m in modes})
    return training.backtest(training.with_features(fe.model_features(rows)), setting, SEED)


def score_all_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved model to every fact row, labelled or not, and write the scores."""
    model, meta = _saved_model(spark, data_dir)
    vf = fe.value_features(_extract(spark, data_dir)[1], keep_all_targets=True)
    modes = meta["vocabulary"].get("shipping_mode", [])
    vf = vf.withColumns({f"shipping_mode_{m}": F.coalesce((F.col("shipping_mode") == F.lit(m)).cast("int"), F.lit(0)) for m in modes})
    rows = training.with_features(fe.model_features(vf))
    scored = training.predict(model, rows).select("extract_file", "line_no", "prob_delayed", "prediction")
    path = work_path(spark, "scores", f"shipments-{folder_key(data_dir)}")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _track_record_sql() -> str:
    from shipflow.plans.etl import CLEANED_LINES_SQL

    figures = [f"{name}_seen, {name}_late_rate" for name in TRACKED.values()]
    joins = [
        f"""JOIN (SELECT l.extract_file, l.line_no, count(h.label) AS {name}_seen, avg((h.label = 1)::INT) AS {name}_late_rate
  FROM lines l LEFT JOIN lines h ON h.{column} = l.{column} AND h.label IS NOT NULL AND h.arrived < l.order_date_parsed
    AND (h.extract_file <> l.extract_file OR h.line_no <> l.line_no)
  GROUP BY ALL) USING (extract_file, line_no)"""
        for column, name in TRACKED.items()
    ]
    return f"""
WITH cleaned AS ({CLEANED_LINES_SQL}),
lines AS (SELECT *, try_strptime(regexp_extract(extract_file, '^extract_([0-9]{{8}}).csv$', 1), '%Y%m%d')::DATE AS arrived FROM cleaned)
SELECT extract_file, line_no, {", ".join(figures)} FROM lines
{" ".join(joins)}
"""


# DuckDB statement of the track-record features over delivery_raw.
TRACK_RECORD_FEATURES_SQL = _track_record_sql()
