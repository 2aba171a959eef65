"""Keyword sets and routing of questions, including greetings and punctuation."""

from pyspark.sql import functions as F

from retailstar.functions.keywords import keyword_set
from retailstar.plans.analytics import question_templates, route_questions


def _conversations(spark, texts):
    return spark.createDataFrame([(i, 0, "user", t) for i, t in enumerate(texts)] + [(99, 1, "assistant", "sales")],
                                 "conv_id long, turn long, role string, text string")


def test_keyword_sets(spark):
    df = spark.createDataFrame([("Region: total sales?",), ("Show all product categories",), ("Hello",), (None,),
                                ("Total sales by product category",), ("Customers' regions, yearly!",)], "t string")
    got = [r[0] for r in df.select(keyword_set(F.col("t"))).collect()]
    assert got == [["region", "sales", "total"], ["product"], [], [], ["category", "product", "sales", "total"],
                   ["customers", "regions", "yearly"]]


def test_routing_examples(spark):
    texts = ["Region: total sales?", "Show all product categories", "Total sales by product category",
             "Can you show me sales from 2014?", "Hello"]
    got = {r.conv_id: r.report for r in route_questions(_conversations(spark, texts)).collect()}
    assert got == {0: "sales_by_region", 1: "product_categories", 2: None, 3: "daily_sales", 4: None}


def test_templates_cover_catalog(spark):
    assert question_templates(spark).count() == 46
