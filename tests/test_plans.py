"""Plan shape: filters and column pruning reach the scan, no Python in relational
jobs, no cartesian products, and HTML crosses no shuffle but the one that deals it out."""

import re

import pytest

from tablewright.operators.pages import spread_for_python
from tablewright.plans import lookup, ranking, training


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_open_invoices_pushes_filters_and_prunes_columns(spark, small):
    text = plan(lookup.open_invoices(spark, small))
    assert "PushedFilters: [IsNotNull(company_id), IsNotNull(unmatched), EqualTo(company_id,TF), EqualTo(unmatched,true)]" in text
    assert "ReadSchema: struct<txn_id:bigint,company_id:string,order_number:bigint,invoice_number:string,unmatched:boolean,line_seq:int>" in text


@pytest.mark.parametrize("job", [
    lookup.invoice_lookup, lookup.reconcile_lookup_responses, lookup.txn_quality_report,
    training.describe_students, training.split_students, training.record_conflicts,
    
])
def test_relational_jobs_stay_in_the_jvm(spark, small, job):
    text = plan(job(spark, small))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_html_is_parsed_before_the_aggregation_shuffle(spark, small):
    text = plan(ranking.build_history(spark, small))
    # the executed plan prints the root first: only the small-input spread by page_id
    # may sit between the parse and the scan, and the raw body never reaches the
    # aggregation exchange above the parse
    parse_at = text.index("MapInPandas")
    above, below = text[:parse_at], text[parse_at:]
    assert above.count("Exchange") == 1
    assert re.search(r"\bhtml#", above) is None
    assert below.count("Exchange") == below.count("Exchange RoundRobinPartitioning")


def test_pages_are_dealt_out_alike_at_every_size(spark):
    shuffles_to = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for rows in (spark.range(1000).repartition(20), spark.range(1000).coalesce(1)):
        assert spread_for_python(rows).rdd.getNumPartitions() == shuffles_to


def test_history_shuffles_once_and_parses_ranking_pages_only(spark, small):
    text = plan(ranking.build_history(spark, small))
    assert text.count("Exchange hashpartitioning(source") == 1
    assert "PushedFilters: [IsNotNull(page_type), EqualTo(page_type,top20)]" in text
