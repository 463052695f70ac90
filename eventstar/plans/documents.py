"""Text jobs: description tag removal and paragraph dedup, page and document cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_description, dedupe_paragraphs, delete_tags


def distinct_descriptions(events: DataFrame) -> DataFrame:
    return events.select("description").where(F.col("description").isNotNull()).distinct()


def dedupe_description_paragraphs(events: DataFrame) -> DataFrame:
    """Each distinct raw description reduced to its distinct paragraphs in first-seen order."""
    return distinct_descriptions(events).select("description", dedupe_paragraphs("description").alias("paragraphs"))


def delete_description_tags(events: DataFrame) -> DataFrame:
    """Each distinct raw description with every tag removed (entities and white space stay)."""
    return distinct_descriptions(events).select("description", delete_tags("description").alias("without_tags"))


def clean_page_text(pages: DataFrame) -> DataFrame:
    """Page markup as one line of plain text, by the event description cleaning rules."""
    return pages.select("page_id", clean_description("html").alias("text_clean"))


def document_paragraphs(documents: DataFrame) -> DataFrame:
    """Each document reduced to its distinct paragraphs, joined by a pilcrow."""
    return documents.select("doc_id", dedupe_paragraphs("text").alias("paragraphs"))
