"""Derivatives of web captures: a metadata record and a plain-text conversion record for every response.

Each derived record refers to the response that it was made from, repeats the
response's target, date and digest, and carries digests of its own, so that it
can be checked and traced without the original file.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.common import map_rows

NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # names that are URLs
DROPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|title|head|body|pre|blockquote)\b", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title", re.I)
ANCHOR = re.compile(r"<a\b[^>]*>", re.I)
HREF = re.compile(r"\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACES = re.compile(r"[^\S\n]+")
LINES = re.compile(r"\s*\n\s*")


def plain_text(page: str) -> str:
    """The visible text of a page, a line for each block."""
    text = DROPPED.sub("", page)
    end = text.rfind(">") + 1  # no tag ends behind it; looking for one from every "<" there would take very long
    text = html.unescape(TAG.sub(lambda tag: "\n" if BREAK.match(tag[0]) else "", text[:end]) + text[end:])
    return LINES.sub("\n", SPACES.sub(" ", text)).strip()


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def title_of(page: str) -> str | None:
    start = TITLE.search(page, 0, page.rfind(">") + 1)
    end = TITLE_END.search(page, start.end()) if start else None
    return html.unescape(page[start.end() : end.start()]) if end else None


def links_of(page: str) -> list[str]:
    found = [HREF.search(tag[0]) for tag in ANCHOR.finditer(page, 0, page.rfind(">") + 1)]
    return [html.unescape(next(filter(None, href.groups()), "")) for href in found if href]


def derive(record_id: str, url: str | None, date: str, payload_digest: str, page: str, source: dict[str, str]) -> list[dict]:
    """The metadata and the conversion record of one response, with the headers of `source` that they don't set themselves."""
    text, title, links = plain_text(page), title_of(page), links_of(page)
    one_line = lambda x: " ".join(x.split())
    fields = [("title", one_line(title))] if title is not None else []
    fields += [("charCount", str(len(text))), *(("outlink", one_line(link)) for link in links)]
    out = []
    for kind, mime, content in (
        ("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields)),
        ("conversion", "text/plain; charset=utf-8", text),
    ):
        body = content.encode("utf-8", "surrogatepass")
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{kind} {record_id}')}>",
            "WARC-Date": date,
            **({"WARC-Target-URI": one_line(url)} if url else {}),
            "WARC-Refers-To": record_id,
            "WARC-Source-Payload-Digest": payload_digest,
            "WARC-Block-Digest": digest(body),
            "Content-Type": mime,
            "Content-Length": str(len(body)),
        }
        own = {name.lower() for name in headers} | {"warc-payload-digest"}  # that one is the source's, repeated above
        headers |= {one_line(name): one_line(value or "") for name, value in source.items() if name.lower() not in own}
        out.append({"record_type": kind, "record_id": headers["WARC-Record-ID"], "headers": headers, "content": content})
    return out


def _derive(batches):
    for batch in batches:
        out = {c: [] for c in ("id", "record_type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest", "content_length", "header", "content")}
        for doc, record, url, date, page, payload, source in zip(*(batch[c] for c in ("id", "record", "url", "date", "page", "digest", "headers"))):
            page = page or ""
            payload = payload or digest(page.encode("utf-8", "surrogatepass"))
            for made in derive(record, url, date, payload, page, dict(source or ())):
                headers = made["headers"]
                out["id"].append(doc)
                out["record_type"].append(made["record_type"])
                out["record_id"].append(made["record_id"])
                out["refers_to"].append(record)
                out["target_uri"].append(url)
                out["payload_digest"].append(payload)
                out["block_digest"].append(headers["WARC-Block-Digest"])
                out["content_length"].append(int(headers["Content-Length"]))
                out["header"].append("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()))
                out["content"].append(made["content"])
        yield out


def derivatives(responses: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z", record_col: str | None = None, date_col: str | None = None, digest_col: str | None = None, headers_col: str | None = None) -> DataFrame:
    """Two rows per response, a metadata and a conversion record, with the header and content that a WARC file holds.

    Returns `id_col`, record_type, record_id, refers_to, target_uri,
    payload_digest, block_digest, content_length, header, content. `record_col` and
    `date_col` name the responses' own record ids and dates; without them, ids
    are made from the id and the address, and every record has `date`. The same
    response always gives the same records. `digest_col` names the responses' payload digests, which are
    computed where they are missing, and `headers_col` their own headers, a map: those that
    don't describe the response record itself are repeated. A null page counts as empty, a null
    address leaves its header out, and repeated rows give repeated records.
    """
    made = F.md5(F.concat_ws(" ", F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(url_col)))
    made = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(made, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))
    rows = responses.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.col(record_col), made) if record_col else made).alias("record"),
        F.col(url_col).alias("url"),
        (F.coalesce(F.col(date_col), F.lit(date)) if date_col else F.lit(date)).alias("date"),
        F.col(html_col).alias("page"),
        (F.col(digest_col) if digest_col else F.lit(None)).cast("string").alias("digest"),
        (F.col(headers_col) if headers_col else F.lit(None)).cast("map<string,string>").alias("headers"),
    )
    id_type = responses.schema[id_col].dataType.simpleString()
    columns = f"id {id_type}, record_type string, record_id string, refers_to string, target_uri string, payload_digest string, block_digest string, content_length long, header string, content string"
    return map_rows(rows, columns, _derive).withColumnRenamed("id", id_col)


def write_records(records: DataFrame, folder: str) -> None:
    """Write derived records as gzip-compressed WARC files, one for each partition, on any file system that Spark reaches."""
    record = F.concat("header", F.lit("\r\n"), "content", F.lit("\r\n"))
    records.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)
