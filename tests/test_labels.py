"""Label expressions: gauge bands, display names and plain-language values."""

from pyspark.sql import functions as F

from heartscope.functions.labels import display_name, feature_label, risk_band, value_label


def test_risk_bands_are_left_closed_with_the_top_included(spark):
    df = spark.createDataFrame([(p,) for p in [0.0, 0.2999, 0.3, 0.5, 0.6999, 0.7, 1.0, 1.01]], "p double")
    got = [r["b"] for r in df.select(risk_band("p").alias("b")).collect()]
    assert got == ["low", "low", "moderate", "elevated", "elevated", "high", "high", None]


def test_display_names_and_value_labels(spark):
    df = spark.createDataFrame([("chol", "233"), ("fbs", "1"), ("cp", "typical_angina"), ("zz_new", ""),
                                ("age", None)], "f string, v string")
    rows = df.select(feature_label("f").alias("fl"), value_label("f", "v").alias("vl"),
                     display_name("f").alias("dn")).collect()
    assert [r["fl"] for r in rows] == ["Cholesterol in the blood", "Raised sugar when fasting", "Kind of chest pain",
                                       "zz_new", "Age"]
    assert [r["vl"] for r in rows] == ["233 mg/dl", "yes", "typical angina", "", ""]
    assert rows[0]["dn"] == "Chol" and rows[3]["dn"] == "Zz New"
