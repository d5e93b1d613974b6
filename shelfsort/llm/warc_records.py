"""Derived WARC records: metadata and plain text for each archived response.

Every response gives a ``metadata`` record (title, language, links, and the
response's own headers and digest) and a ``conversion`` record with its text.
Both name the response in ``WARC-Refers-To`` and keep its target URI.
"""

from __future__ import annotations

import re
from base64 import b32encode
from hashlib import sha1
from html import unescape
from uuid import UUID, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Namespace of the record ids, which follow from the response's id and digest.
NAMESPACE = UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")

# A quoted value may hold any character, also those that would end the tag.
_TAG = re.compile(
    r"""<(?:(!--)|(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>|[!?][^<>]*+>)"""
)
_HIDDEN = re.compile(r"</(script|style|template|textarea|noscript)\b", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?+""")
_INLINE = {"a", "abbr", "b", "code", "em", "font", "i", "mark", "q", "s", "small", "span", "strong", "sub", "sup", "u"}
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[\s]*")


def read_html(html: str) -> tuple[str, str, str, list[str]]:
    """Text, title, language and link targets of a page, in one pass over its tags.

    Scripts, styles and comments are left out; one that never ends takes the
    rest of the page.
    """
    text, title, lang, links = [], "", "", []
    closings = [(m.start(), m[1].lower()) for m in _HIDDEN.finditer(html)][::-1]
    at = 0
    while tag := _TAG.search(html, at):
        text.append(html[at : tag.start()])
        at = tag.end()
        if tag[1]:
            end = html.find("-->", at)
            at = len(html) if end < 0 else end + 3
            continue
        name = (tag[3] or "").lower()
        if name == "title" and tag[2]:
            title = title or text.pop()
        elif name in ("script", "style", "template", "textarea", "noscript") and not tag[2]:
            while closings and (closings[-1][0] < at or closings[-1][1] != name):
                closings.pop()
            at = closings[-1][0] if closings else len(html)
        elif name in ("a", "html") and not tag[2]:
            found = {}
            for m in _ATTRIBUTE.finditer(tag[4]):
                found.setdefault(m[1].lower(), m[2] or m[3] or m[4] or "")
            if name == "html":
                lang = lang or found.get("lang", "")
            elif found.get("href"):
                links.append(unescape(found["href"]))
        if name not in _INLINE:
            text.append("\n")
    text.append(html[at:])
    clean = _LINES.sub("\n", _BLANKS.sub(" ", unescape("".join(text)))).strip()
    return clean, " ".join(unescape(title).split()), lang, links


def digest(block: bytes) -> str:
    return "sha1:" + b32encode(sha1(block).digest()).decode()


def _field(value: str) -> str:
    """A header value on one line."""
    return " ".join(value.split())


def _record(kind: str, name: str, refers_to: str, uri: str, date: str | None, content_type: str, block: bytes) -> dict:
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid5(NAMESPACE, f'{refers_to} {kind} {name}')}>",
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    return {"type": kind, "headers": [(k, v) for k, v in headers.items() if v], "block": block.decode()}


def derive(name: str, uri: str | None, html: str | None, headers: str | None, date: str | None, given: str | None) -> list[dict]:
    """The metadata and the conversion record of one response."""
    payload, uri = (html or "").encode(), _field(uri or "")
    source = digest(payload)
    refers_to = given or f"<urn:uuid:{uuid5(NAMESPACE, f'{name} {uri} {source}')}>"
    text, title, lang, links = read_html(html or "")
    fields = [("source-payload-digest", source), ("source-content-length", str(len(payload)))]
    fields += [("source-header", _field(line)) for line in (headers or "").splitlines() if line.strip()]
    fields += [("title", title), ("language", _field(lang))] + [("outlink", _field(link)) for link in links]
    block = "".join(f"{key}: {value}\r\n" for key, value in fields if value).encode()
    return [
        _record("metadata", name, refers_to, uri, date, "application/warc-fields", block),
        _record("conversion", name, refers_to, uri, date, "text/plain", text.encode()),
    ]


def derive_records(
    responses: DataFrame,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    headers: Column | None = None,
    date: Column | None = None,
    record_id: Column | None = None,
) -> DataFrame:
    """Two rows for each response: ``(id, type, headers, block)``.

    ``headers`` holds the response's HTTP headers as text, ``date`` its WARC
    date and ``record_id`` its WARC record id; without one, an id is made from
    the row's id, URL and payload, so repeated rows refer to the same response.
    A null URL or payload counts as empty.
    """
    nothing = F.lit(None).cast("string")
    kind = pa.struct({"type": pa.string(), "headers": pa.map_(pa.string(), pa.string()), "block": pa.string()})

    def build(*columns: pa.Array) -> pa.Array:
        return pa.array([derive(*row) for row in zip(*(c.to_pylist() for c in columns))], pa.list_(kind))

    given = (nothing if c is None else c.cast("string") for c in (headers, date, record_id))
    name = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    records = F.arrow_udf(build, "array<struct<type:string,headers:map<string,string>,block:string>>")(
        name, F.col(url), F.col(payload), *given
    )
    return responses.select(id_column, F.explode(records).alias("record")).select(id_column, "record.*")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files, one for each partition."""
    lines = F.transform(F.map_entries("headers"), lambda h: F.concat(h["key"], F.lit(": "), h["value"]))
    head = F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, "\r\n"))
    records.select(F.concat(head, F.lit("\r\n\r\n"), "block").alias("record")).write.text(
        path, compression="gzip", lineSep="\r\n\r\n"
    )
