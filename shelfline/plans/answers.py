"""Atomic publishing of the answers to the recurring business questions."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.errors import CheckFailedError
from shelfline.operators import checks
from shelfline.operators.combine import union_by_name
from shelfline.plans.job import Job
from shelfline.reports.questions import QUESTIONS, answer_all
from shelfline.sources.publishing import Output
from shelfline.sources.tables import Tables

log = logging.getLogger(__name__)


def publish_answers(
    warehouse: Tables, output: Output, *, strict: bool = False
) -> DataFrame:
    """Publish one table per question, such as ``q04_product_ranking``, and return their sizes.

    If a required answer is missing, the previous release stays current. The error names the
    question and is raised if ``strict``; otherwise it is logged and reflected in ``passed``.
    """
    try:
        with Job(output) as job:
            summary = _write_answers(job, warehouse)
    except CheckFailedError as exc:
        if strict:
            raise
        log.error("%s published nothing: %s", output.name, exc)
    return summary


def _write_answers(job: Job, warehouse: Tables) -> DataFrame:
    answers = answer_all(warehouse, job.scratch)
    table_names = {
        question_id: f"{question_id.lower()}_{question.subject}"
        for question_id, question in QUESTIONS.items()
    }
    written = job.write_all(
        (name, answers[question_id]) for question_id, name in table_names.items()
    )
    sizes = union_by_name(
        QUESTIONS[question_id]
        .measure(written[name])
        .select(F.lit(question_id).alias("question"), "*")
        for question_id, name in table_names.items()
    )
    summary = job.draft.write("receipt", sizes)
    audit_exprs = (
        "question AS source_table",
        "'unanswered' AS rule",
        "int(NOT passed) AS violations",
    )
    job.require(checks.expect_clean_audit(summary.selectExpr(*audit_exprs)))
    return summary
