"""Text jobs against plain-Python versions of the same rules."""

import re

from eventstar.plans import documents
from eventstar.sources.readers import read_source


def clean(text):
    if text is None:
        return None
    out = re.sub(r"<[^>]+>", " ", text)
    for entity, plain in (("&nbsp;", " "), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"')):
        out = out.replace(entity, plain)
    return re.sub(r"[ \t\n\r\f\v]+", " ", out).strip(" ")


def paragraphs(text):
    if text is None:
        return None
    seen = []
    for piece in re.split(r"\n+", text):
        piece = piece.strip(" ")
        if piece and piece not in seen:
            seen.append(piece)
    return "¶".join(seen)


def test_clean_page_text(spark, data_dir):
    pages = read_source(spark, str(data_dir / "sf0.01"), "pages")
    expected = {r["page_id"]: clean(r["html"]) for r in pages.collect()}
    got = {r["page_id"]: r["text_clean"] for r in documents.clean_page_text(pages).collect()}
    assert got == expected


def test_document_paragraphs(spark, data_dir):
    docs = read_source(spark, str(data_dir / "sf0.01"), "documents")
    expected = {r["doc_id"]: paragraphs(r["text"]) for r in docs.collect()}
    got = {r["doc_id"]: r["paragraphs"] for r in documents.document_paragraphs(docs).collect()}
    assert got == expected


def test_description_jobs(spark, data_dir):
    events = read_source(spark, str(data_dir / "odd"), "events_raw")
    descriptions = {r[0] for r in events.select("description").collect() if r[0] is not None}
    got = {r["description"]: r["paragraphs"] for r in documents.dedupe_description_paragraphs(events).collect()}
    assert got == {d: paragraphs(d) for d in descriptions}
    got = {r["description"]: r["without_tags"] for r in documents.delete_description_tags(events).collect()}
    assert got == {d: re.sub(r"<[^>]*>", "", d) for d in descriptions}
