"""Reply suggestion jobs: build prompts from similar cases, call a text service and parse its responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from ticketmill.ml.embedding import ModelEmbedder
from ticketmill.operators import answers, knowledge
from ticketmill.operators.answers import (
    Dispatcher,
    HttpService,
    TextService,
    quote_nearest_resolution,
)
from ticketmill.plans.exports import import_cases
from ticketmill.plans.retrieval import (
    TEXT_INDEX,
    open_index,
    read_questions,
    update_knowledge_index,
)
from ticketmill.search.text_index import TextIndex
from ticketmill.sources import files
from ticketmill.sources.csv_tables import write_csv
from ticketmill.sources.stored import StoredTable
from ticketmill.sources.tables import (
    read_complaints,
    read_table,
    table_version,
    write_table,
)
from ticketmill.workspace import resolve_output_dir

logger = logging.getLogger(__name__)

SERVICE_URL_SETTING = "spark.ticketmill.textService.url"
SERVICE_TOKEN_SETTING = "spark.ticketmill.textService.token"
_CASE_INDEX = "case_text_index"
_CASE_FILE_INDEX = "case_file_index"
_REPLY_COLUMNS = ("service", "answer", "no_solution", "error")


def suggest_resolutions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_distance: float | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Write a prompt for each complaint, with its three nearest cases from the stored index as context.

    Cases whose squared distance exceeds `max_distance` are excluded. Setting `recall` enables approximate search.
    """
    output_root = resolve_output_dir(spark, output_dir)
    prompts = open_index(spark, data_dir, output_root, recall).prompts(
        read_questions(spark, data_dir), max_distance
    )
    return write_table(prompts, output_root, "prompts").drop("case_ids")


def _build_prompts_from_text(
    index: TextIndex, data_dir: str, output_root: str, recall: float | None = None
) -> DataFrame:
    questions = knowledge.questions(
        read_complaints(index.entries.spark, data_dir, "complaint_text")
    )
    return write_table(
        index.prompts(questions, recall), output_root, "prompts_from_text"
    )


def suggest_resolutions_from_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelEmbedder | None = None,
) -> DataFrame:
    """Embed the case and complaint texts, then write prompts as in `suggest_resolutions` using those embeddings.

    Text that is entirely out of vocabulary has no nearest neighbours, so such complaints get the fallback answer.
    """
    output_root = resolve_output_dir(spark, output_dir)
    index = TextIndex(spark, f"{output_root}/{_CASE_INDEX}", model)
    documents = read_table(spark, data_dir, "kb_cases")
    documents = knowledge.case_documents(documents)
    index.build(documents, documents, table_version(spark, data_dir, "kb_cases"))
    return _build_prompts_from_text(index, data_dir, output_root).drop("case_ids")


def _get_text_service(spark: SparkSession) -> TextService:
    if url := spark.conf.get(SERVICE_URL_SETTING, None):
        return HttpService(url, spark.conf.get(SERVICE_TOKEN_SETTING, None))
    logger.info(
        "%s is not set, so replies quote the nearest resolution", SERVICE_URL_SETTING
    )
    return quote_nearest_resolution


def _dispatch_prompts(
    prompts: DataFrame,
    output_root: str,
    service: TextService | None,
    num_tasks: int | None = None,
) -> DataFrame:
    spark = prompts.sparkSession
    dispatcher = Dispatcher(service or _get_text_service(spark), num_tasks)
    return dispatcher.answer(
        prompts, StoredTable(spark, f"{output_root}/service_calls")
    )


def generate_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: TextService | None = None,
    sending_tasks: int | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Request a reply to each complaint from the text service and store it with its sources.

    Prompts are deduplicated, and responses are cached per service across runs. Each row records its `service`.
    Complaints without sources get the fallback answer. If every call for a complaint fails, `error` is set and
    the complaint is retried on the next run.
    """
    output_root = resolve_output_dir(spark, output_dir)
    replies = _dispatch_prompts(
        suggest_resolutions(spark, data_dir, output_root, recall=recall),
        output_root,
        service,
        sending_tasks,
    )
    return write_table(
        replies.select("complaint_id", "sources", *_REPLY_COLUMNS),
        output_root,
        "suggested_replies",
    )


def _generate_answers(
    index: TextIndex,
    data_dir: str,
    output_root: str,
    service: TextService | None,
    recall: float | None,
) -> DataFrame:
    replies = _dispatch_prompts(
        _build_prompts_from_text(index, data_dir, output_root, recall),
        output_root,
        service,
    )
    return write_table(
        replies.select("complaint_id", "case_ids", "sources", *_REPLY_COLUMNS),
        output_root,
        "answers",
    )


def answer_from_case_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    case_file: str | None = None,
    service: TextService | None = None,
    model: ModelEmbedder | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Answer every complaint from a CSV of solved cases, without precomputed embeddings.

    The file is imported and embedded once; later runs embed only the complaints, until the file changes. If
    `case_file` is omitted, a CSV export of `kb_cases` is used. See `generate_replies` for caching and retries.
    """
    output_root = resolve_output_dir(spark, output_dir)
    if not case_file:
        cases = read_table(spark, data_dir, "kb_cases").select(
            "case_id", "issue_description", "resolution_notes"
        )
        case_file = write_csv(
            cases,
            f"{output_root}/case_file",
            table_version(spark, data_dir, "kb_cases"),
        )
    index = TextIndex(spark, f"{output_root}/{_CASE_FILE_INDEX}", model)
    version = files.fingerprint(spark, case_file)
    if not index.entries.has(version):
        documents = knowledge.case_documents(
            import_cases(spark, case_file, f"{output_root}/imported")
        )
        index.build(documents, documents, version)
    return _generate_answers(index, data_dir, output_root, service, recall)


def answer_from_knowledge_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: TextService | None = None,
    model: ModelEmbedder | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Answer every complaint from the index of cases and solved tickets maintained by `update_knowledge_index`."""
    output_root = resolve_output_dir(spark, output_dir)
    index = TextIndex(spark, f"{output_root}/{TEXT_INDEX}", model)
    if not index.entries.exists():
        update_knowledge_index(spark, data_dir, output_root, model)
    return _generate_answers(index, data_dir, output_root, service, recall).drop(
        "case_ids"
    )


def unwrap_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the answer from each text service response body (plain text or a list of content blocks)."""
    replies = answers.with_answers(read_table(spark, data_dir, "assistant_replies"))
    return replies.select("reply_id", "complaint_id", "form", "answer", "no_solution")


def assemble_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the customer-facing response to each complaint: the latest usable answer and its source cases."""
    index = open_index(spark, data_dir, output_dir)
    latest_answers = answers.latest_answers(
        read_table(spark, data_dir, "assistant_replies")
    )
    return (
        index.with_sources(read_questions(spark, data_dir))
        .join(latest_answers, "complaint_id", "left")
        .select(
            "complaint_id",
            zeroifnull("replies").alias("replies"),
            "reply_id",
            "answer",
            "sources",
        )
    )


JOBS = (
    suggest_resolutions,
    suggest_resolutions_from_text,
    generate_replies,
    answer_from_case_file,
    answer_from_knowledge_index,
    unwrap_replies,
    assemble_responses,
)
