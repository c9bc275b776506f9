"""Fare-band model: labels, category encoders, training, scoring and metrics.

A model is three small tables: coefficients ``(class_id, term, weight)``,
category codes ``(feature, category, code)`` and display bands
``(class_id, band_name, low, high)``.  A class score is the class intercept
plus the sum of weight times feature value over the seven features
(categories as their integer codes, numbers unscaled); the predicted class
has the highest score, ties going to the lower class.

Those tables are tiny and bounded, so they are read to the driver once (with
an explicit row limit) and applied as literal expressions: scoring is a
projection inside whole-stage code generation, with no join and no shuffle.
Training uses MLlib's distributed logistic regression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.labels import band_label
from tripmart.operators.reports import (
    CATEGORY_FEATURES,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
)

N_CLASSES = 3
# Upper bound on rows of any model parameter table read to the driver.
MAX_PARAMETER_ROWS = 100_000

# Valid ranges of the numeric features.
NUMERIC_RANGES = {"pickup_hour": (0, 23), "pickup_dayofweek": (1, 7), "passenger_count": (1, 8)}


class ParameterTableTooLarge(ValueError):
    """A model parameter table holds more rows than may be broadcast as literals."""


def collect_bounded(df: DataFrame, max_rows: int = MAX_PARAMETER_ROWS) -> list:
    """Rows of a small table, refusing tables above ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ParameterTableTooLarge(f"more than {max_rows} rows")
    return rows


# -- encoders --------------------------------------------------------------


def fit_category_codes(frame: DataFrame, features=CATEGORY_FEATURES) -> DataFrame:
    """Codes 0..k-1 of each category feature's distinct values in code-point order.

    Values are taken exactly as stored (case and spaces matter).  The
    distinct values are found with a distributed aggregate; only the small
    distinct set is numbered, per feature.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category")) for f in features])
    )
    distinct = frame.select(pairs.alias("p")).select("p.feature", "p.category").distinct()
    w = Window.partitionBy("feature").orderBy("category")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


@dataclass
class PriceBandModel:
    """A linear three-class fare-band model with its encoders and display bands."""

    version: int | None
    intercepts: list[float]
    weights: list[dict[str, float]]
    codes: dict[str, dict[str, int]]
    bands: dict[int, tuple[str, float, float]] = field(default_factory=dict)
    alias: str | None = None

    # -- construction -----------------------------------------------------

    @classmethod
    def from_rows(cls, coefficients, codes, bands, version: int | None = None,
                  alias: str | None = None) -> "PriceBandModel":
        """Build from parameter rows of one version (already on the driver)."""
        intercepts = [0.0] * N_CLASSES
        weights = [dict.fromkeys(MODEL_FEATURES, 0.0) for _ in range(N_CLASSES)]
        for r in coefficients:
            if r.term == "intercept":
                intercepts[r.class_id] = float(r.weight)
            else:
                weights[r.class_id][r.term] = float(r.weight)
        code_map: dict[str, dict[str, int]] = {f: {} for f in CATEGORY_FEATURES}
        for r in codes:
            code_map.setdefault(r.feature, {})[r.category] = int(r.code)
        band_map = {int(r.class_id): (r.band_name, float(r.low), float(r.high)) for r in bands}
        return cls(version, intercepts, weights, code_map, band_map, alias)

    @classmethod
    def from_tables(cls, coefficients: DataFrame, codes: DataFrame, bands: DataFrame | None,
                    version: int | None = None, alias: str | None = None) -> "PriceBandModel":
        """Build from the three parameter tables, already filtered to one version."""
        return cls.from_rows(
            collect_bounded(coefficients.select("class_id", "term", "weight")),
            collect_bounded(codes.select("feature", "category", "code")),
            collect_bounded(bands.select("class_id", "band_name", "low", "high")) if bands is not None else [],
            version,
            alias,
        )

    @staticmethod
    def _parameter_rows(pricing_model: DataFrame, category_codes: DataFrame,
                        price_bands: DataFrame | None) -> list:
        """All rows of the three small tables, read to the driver in one bounded job."""
        parts = [
            pricing_model.select(F.lit("coefficient").alias("kind"), "model_version", "alias",
                                 "class_id", "term", "weight"),
            category_codes.select(F.lit("code").alias("kind"), "model_version", "feature",
                                  "category", "code"),
        ]
        if price_bands is not None:
            parts.append(price_bands.select(F.lit("band").alias("kind"), "model_version", "class_id",
                                            "band_name", "low", "high"))
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p, allowMissingColumns=True)
        return collect_bounded(union)

    @classmethod
    def _from_parameter_rows(cls, rows: list, version: int) -> "PriceBandModel":
        coefficient_rows = [r for r in rows if r.kind == "coefficient" and r.model_version == version]
        alias = next((r.alias for r in coefficient_rows if r.alias is not None), None)
        return cls.from_rows(
            coefficient_rows,
            [r for r in rows if r.kind == "code" and r.model_version == version],
            [r for r in rows if r.kind == "band" and r.model_version == version],
            int(version),
            alias,
        )

    @classmethod
    def load_all(cls, pricing_model: DataFrame, category_codes: DataFrame,
                 price_bands: DataFrame | None = None) -> dict[int, "PriceBandModel"]:
        """Every saved version, by version number, from one bounded read."""
        rows = cls._parameter_rows(pricing_model, category_codes, price_bands)
        versions = sorted({r.model_version for r in rows if r.kind == "coefficient"})
        return {v: cls._from_parameter_rows(rows, v) for v in versions}

    @classmethod
    def load(cls, pricing_model: DataFrame, category_codes: DataFrame,
             price_bands: DataFrame | None = None, alias: str | None = "Production",
             version: int | None = None) -> "PriceBandModel":
        """Load the version carrying ``alias`` (or the given ``version``) from the tables.

        The three small tables are read to the driver in one bounded job (a
        union of their rows) and the version is picked from those rows.
        """
        rows = cls._parameter_rows(pricing_model, category_codes, price_bands)
        coefficient_rows = [r for r in rows if r.kind == "coefficient"]
        if version is None:
            found = {r.model_version for r in coefficient_rows if r.alias == alias}
            if len(found) != 1:
                raise LookupError(f"expected one model version with alias {alias!r}, found {len(found)}")
            version = found.pop()
        return cls._from_parameter_rows(rows, version)

    # -- expressions ------------------------------------------------------

    def code_of(self, feature: str, value: Column) -> Column:
        """Code of a stored category text; NULL when the version does not know it."""
        mapping = self.codes.get(feature, {})
        if not mapping:
            return F.lit(None).cast("int")
        lookup = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
        return F.try_element_at(lookup, value.cast("string"))

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the four category columns with this version's codes."""
        return df.withColumns({f: self.code_of(f, F.col(f)) for f in CATEGORY_FEATURES})

    def predict(self, features: dict[str, Column]) -> Column:
        """Predicted class (int) from the seven encoded features; NULL if any is NULL."""
        scores = []
        for k in range(N_CLASSES):
            s = F.lit(self.intercepts[k])
            for f in MODEL_FEATURES:
                s = s + F.lit(self.weights[k][f]) * features[f].cast("double")
            scores.append(s)
        s0, s1, s2 = scores
        best = F.when((s0 >= s1) & (s0 >= s2), F.lit(0)).when(s1 >= s2, F.lit(1)).otherwise(F.lit(2))
        present = F.lit(True)
        for f in MODEL_FEATURES:
            present = present & features[f].isNotNull()
        return F.when(present, best).cast("int")

    def band_text(self, cls_col: Column) -> Column:
        """Label text of a predicted class."""
        if not self.bands:
            return F.lit(None).cast("string")
        labels = F.create_map(
            *[x for k, (name, lo, hi) in sorted(self.bands.items()) for x in (F.lit(k), F.lit(band_label(name, lo, hi)))]
        )
        return F.try_element_at(labels, cls_col)

    def band_name(self, cls_col: Column) -> Column:
        if not self.bands:
            return F.lit(None).cast("string")
        names = F.create_map(*[x for k, (name, _, _) in sorted(self.bands.items()) for x in (F.lit(k), F.lit(name))])
        return F.try_element_at(names, cls_col)

    def predict_frame(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Add the predicted class of rows holding the seven raw (unencoded) features."""
        feats = {f: self.code_of(f, F.col(f)) for f in CATEGORY_FEATURES}
        feats.update({f: F.col(f) for f in NUMERIC_FEATURES})
        return df.withColumn(out, self.predict(feats))

    # -- tables -----------------------------------------------------------

    def coefficient_rows(self) -> list[tuple]:
        rows = []
        for k in range(N_CLASSES):
            rows.append((k, "intercept", self.intercepts[k]))
            for f in MODEL_FEATURES:
                rows.append((k, f, self.weights[k][f]))
        return rows


COEFFICIENT_SCHEMA = "class_id int, term string, weight double"


# -- metrics ---------------------------------------------------------------


def classification_metrics(scored: DataFrame, label: str = "fare_label",
                           prediction: str = "prediction") -> dict:
    """Accuracy, weighted F1 and per-class precision, recall, F1 and support.

    The confusion counts are one distributed aggregate of at most
    3 x 4 rows; rows without a prediction count as wrong.
    """
    cells = collect_bounded(scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n")), 1000)
    total = sum(r.n for r in cells)
    per_class = {}
    correct_all = 0
    for k in range(N_CLASSES):
        tp = sum(r.n for r in cells if r[label] == k and r[prediction] == k)
        predicted = sum(r.n for r in cells if r[prediction] == k)
        support = sum(r.n for r in cells if r[label] == k)
        precision = tp / predicted if predicted else 0.0
        recall = tp / support if support else 0.0
        f1 = 2 * precision * recall / (precision + recall) if (precision + recall) else 0.0
        per_class[k] = {"precision": precision, "recall": recall, "f1": f1, "support": float(support)}
        correct_all += tp
    accuracy = correct_all / total if total else None
    weighted = sum(per_class[k]["f1"] * per_class[k]["support"] for k in per_class) / total if total else None
    majority = max((per_class[k]["support"] for k in per_class), default=0.0) / total if total else None
    return {
        "rows": total,
        "scored": sum(r.n for r in cells if r[prediction] is not None),
        "accuracy": accuracy,
        "weighted_f1": weighted,
        "majority_share": majority,
        "per_class": per_class,
    }


def metrics_frame(spark: SparkSession, m: dict) -> DataFrame:
    """Metrics as rows (metric, class_id, value)."""
    rows = [("accuracy", None, m["accuracy"]), ("weighted_f1", None, m["weighted_f1"])]
    for k in range(N_CLASSES):
        for name in ("precision", "recall", "f1", "support"):
            rows.append((name, k, m["per_class"][k][name]))
    return spark.createDataFrame(rows, "metric string, class_id int, value double")


# -- training ----------------------------------------------------------------


def fit_logistic(train: DataFrame, C: float = 5.0, max_iter: int = 500, tol: float = 1e-8,
                 label: str = "fare_label") -> PriceBandModel:
    """Fit the three-class L2 logistic regression on encoded rows.

    Minimises C * (sum of log losses) + 1/2 * (sum of squared weights),
    intercepts unpenalised and features unscaled.  MLlib averages the loss
    over n rows and penalises regParam / 2 * |W|^2, so regParam = 1 / (C n)
    and standardization is off.  The fit is distributed: each iteration is
    one tree aggregate of gradients over the cached feature vectors.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    vectors = (
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
        .transform(train.select(*MODEL_FEATURES, F.col(label).cast("double").alias("label")))
        .select("features", "label")
        .persist()
    )
    try:
        n = vectors.count()
        if n == 0:
            raise ValueError("no training rows")
        lr = LogisticRegression(
            family="multinomial",
            regParam=1.0 / (C * n),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=max_iter,
            tol=tol,
        )
        fitted = lr.fit(vectors)
    finally:
        vectors.unpersist()
    matrix = fitted.coefficientMatrix.toArray()
    intercepts = list(fitted.interceptVector.toArray())
    while len(intercepts) < N_CLASSES:
        intercepts.append(0.0)
    mean = sum(intercepts) / N_CLASSES
    weights = []
    for k in range(N_CLASSES):
        row = matrix[k] if k < len(matrix) else [0.0] * len(MODEL_FEATURES)
        weights.append({f: float(row[j]) for j, f in enumerate(MODEL_FEATURES)})
    return PriceBandModel(None, [float(b - mean) for b in intercepts], weights, {})


# -- scoring requests ------------------------------------------------------------

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in MODEL_FEATURES])
REQUEST_SCHEMA = T.StructType([T.StructField("dataframe_records", T.ArrayType(RECORD_SCHEMA))])

_DIGITS = r"\A[0-9]+\z"

# Parse bodies as standard JSON: no single-quoted strings, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``records`` (the parsed record array) and ``well_formed`` to logged requests.

    A body is well formed when it is JSON whose top level holds a
    ``dataframe_records`` array of objects.  Fields bind by name; field order
    and extra fields do not matter; each value is kept as its JSON text.

    The parser stops at the end of the first value and ignores what follows.
    So the body is parsed as the only element of an array and as the value of a
    field: no trailing text fits both.
    """
    field = T.StructType([T.StructField("b", REQUEST_SCHEMA)])
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(REQUEST_SCHEMA), STRICT_JSON)
    nested = F.from_json(F.concat(F.lit('{"b": '), "body", F.lit("}")), field, STRICT_JSON)
    only_value = (F.size(listed) == 1) & nested["b"]["dataframe_records"].isNotNull()
    records = F.when(only_value, F.get(listed, F.lit(0))["dataframe_records"])
    return requests.withColumn("records", records).withColumn(
        "records", F.when(~F.exists("records", lambda r: r.isNull()), F.col("records"))
    ).withColumn("well_formed", F.col("records").isNotNull())


def validate_record(model: PriceBandModel, r: Column) -> Column:
    """Struct of the seven features as validated ints plus ``valid``.

    A category takes its code (JSON integer or digit string) or its exact
    category text in the model's encoders; a numeric field takes an integer
    in its range.  Anything else, missing or null gives NULL and valid false.
    """
    values = {}
    for f in CATEGORY_FEATURES:
        text = r[f]
        known = sorted(set(model.codes.get(f, {}).values()))
        as_code = F.when(text.rlike(_DIGITS), text.try_cast("int"))
        code_ok = as_code.isin(*known) if known else F.lit(False)
        values[f] = F.when(code_ok, as_code).otherwise(model.code_of(f, text))
    for f in NUMERIC_FEATURES:
        text = r[f]
        lo, hi = NUMERIC_RANGES[f]
        as_int = F.when(text.rlike(_DIGITS), text.try_cast("int"))
        values[f] = F.when(as_int.between(lo, hi), as_int)
    valid = F.lit(True)
    for f in MODEL_FEATURES:
        valid = valid & values[f].isNotNull()
    return F.struct(*[values[f].alias(f) for f in MODEL_FEATURES], valid.alias("valid"))


def validated_records(model: PriceBandModel, requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per distinct request_id with ``records`` validated in place (array order kept).

    Rows sharing a request_id are identical copies, so whole rows are
    de-duplicated (a hash aggregate); ``dedupe=False`` skips this for input
    that is already distinct.
    """
    if dedupe:
        requests = requests.distinct()
    return parse_requests(requests).withColumn(
        "records", F.transform("records", lambda r: validate_record(model, r))
    )


def explode_records(model: PriceBandModel, requests: DataFrame) -> DataFrame:
    """One typed row per record of each well-formed request, with its 0-based position."""
    v = validated_records(model, requests).filter("well_formed")
    return v.select("request_id", F.posexplode("records").alias("position", "r")).select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        *[F.col("r")[f].cast("int").alias(f) for f in MODEL_FEATURES],
        F.col("r")["valid"].alias("valid"),
    )


def answer_requests(model: PriceBandModel, requests: DataFrame, dedupe: bool = True,
                    keep=()) -> DataFrame:
    """Reply per distinct request: status and the band text of each record, in order.

    The reply is computed inside each request row with a higher-order
    ``transform`` over its record array, so a request is never exploded,
    shuffled and regrouped, and a large request costs no more than its size.
    """
    v = validated_records(model, requests, dedupe)

    def band(r):
        cls = model.predict({f: r[f] for f in MODEL_FEATURES})
        return F.when(r["valid"], model.band_text(cls))

    predictions = F.when(F.col("well_formed"), F.transform("records", band))
    return v.select(
        "request_id",
        F.when(F.col("well_formed"), F.lit("ok")).otherwise(F.lit("malformed")).alias("status"),
        predictions.cast(T.ArrayType(T.StringType())).alias("predictions"),
        *keep,
    )
