"""Secrets in documents, told apart by who else has them.

Three kinds of text are always secrets: values assigned to a password or token
name, cloud access keys, and long hexadecimal keys.  Further strings only look
like credentials: tokens with a service's prefix, and long mixed strings.  For
these, and to tell published examples from live keys, the whole corpus is asked:
a value that many owners have is copied from somewhere public, while one that few
have is likely theirs.  Values are compared by hash, and counted by distinct
repository and owner.  Exact and near copies of a document count as one document, so
that copying a text does not make the keys in it public.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.simhash import fingerprint, majority_bits, near_links
from marketlens.llm.texts import slices
from marketlens.session import materialize

#: Kinds in the order in which spans that start together are listed: name, pattern, group that is the value, its least length.
BASE_KINDS = (
    ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
#: These count unless they are widely copied: tokens with a service's prefix, signed web tokens, private keys.
FURTHER_KINDS = (
    ("service", re.compile(r"(?<![A-Za-z0-9])(?:gh[pousr]_|xox[abprs]-|sk_live_|rk_live_|glpat-|AIza)[A-Za-z0-9_-]{16,}"), 0, 20),
    ("signed", re.compile(r"(?<![A-Za-z0-9])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 0, 28),
    ("private", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-(?!----))+-----END [A-Z ]*PRIVATE KEY-----"), 0, 60),
)
#: Long runs in which letters and digits are mixed, for credentials that nothing else gives away; judged like the further kinds.
LEAST_MIXED = 24
MIXED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}={0,2}" % LEAST_MIXED)
#: Where one piece of a run ends and the next begins; a capital and the small letters after it are one piece, as in names.
_TURN = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[A-Z][A-Z])[a-z]")
TURN_EVERY = 5  # random strings turn every 2 to 3 characters, names of several words every 6 or more
TURN_EVERY_ONE_CASE = 8  # without capitals, or with nothing else, only digits make turns
KINDS = [k[0] for k in BASE_KINDS + FURTHER_KINDS] + ["mixed"]
BASE = [k[0] for k in BASE_KINDS]
#: Mixed runs that name things and open nothing: identifiers, and checksums of packages.  So does data embedded in a page.
IDENTIFIER = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Fa-f])")
CHECKSUM = re.compile(r"sha(?:1|224|256|384|512)-")
EMBEDDED = "base64,"
#: A value that so many owners have, or so many repositories whoever owns them, is a published example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 10
BATCH_BYTES = 8_000_000
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:bigint>"


def is_mixed(run: str) -> bool:
    """Whether a run has letters and digits in such disorder that it is no name, path or number."""
    every = TURN_EVERY_ONE_CASE if run in (run.lower(), run.upper()) else TURN_EVERY
    return bool(re.search("[0-9]", run) and re.search("[A-Za-z]", run)) and every * len(_TURN.findall(run)) >= len(run)


def find_spans(text: str) -> list[dict]:
    """All candidates of a text in order: kind, place in code points, and a 64-bit hash of the value."""
    found = []

    def add(rank: int, start: int, end: int, value: str) -> None:
        digest = hashlib.blake2b(value.encode(), digest_size=8).digest()
        found.append({"start": start, "rank": rank, "end": end, "kind": KINDS[rank], "value": int.from_bytes(digest, "big", signed=True)})

    for rank, (_, pattern, group, least) in enumerate(BASE_KINDS + FURTHER_KINDS):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                add(rank, m.start(), m.end(), m[group])
    rest, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in found):  # what another kind has found is not looked at again
        if end > at:
            rest += text[at:start], " " * (end - max(start, at))
            at = end
    rest, data_until = "".join([*rest, text[at:]]), -1
    for m in MIXED.finditer(rest):
        if rest.endswith(EMBEDDED, 0, m.start()) or 0 <= data_until and not rest[data_until:m.start()].strip():
            data_until = m.end()  # embedded data may go on in the next line
        elif not CHECKSUM.match(m[0]) and len(run := IDENTIFIER.sub("", m[0])) >= LEAST_MIXED and is_mixed(run):
            add(len(KINDS) - 1, m.start(), m.end(), m[0])
    return sorted(found, key=lambda s: (s["start"], s["rank"]))


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_spans``, what :func:`find_spans` finds in ``text``, and the text's SimHash ``_print`` in place of that column."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.int64())]))

    def run(batches):
        for part in slices(batches, BATCH_BYTES):
            texts = part.column("text").to_pylist()
            spans, prints = pa.array(map(find_spans, texts), kind), pa.array([majority_bits(fingerprint(t)) for t in texts], pa.int64())
            kept = part.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, spans, prints], names=[*kept.schema.names, "_spans", "_print"])

    texts = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    columns = ", ".join(f"`{c}` {t}" for c, t in docs.drop("text").dtypes)
    return texts.mapInArrow(run, f"{columns}, _spans array<{SPAN}>, _print bigint")


def originals(found: DataFrame) -> DataFrame:
    """``_print, _original``: repository and owner of the one document that stands for all near copies of a fingerprint."""
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    prints = materialize(found.groupBy("_print").agg(F.min(F.struct(known("_owner"), known("_repository"))).alias("_first")), "secret-prints")
    groups = connected_components(near_links(prints.select(F.col("_print").alias("fingerprint")))).withColumnRenamed("node", "_print")
    named = materialize(prints.join(groups, "_print", "left").withColumn("component", F.coalesce("component", "_print")), "secret-copies")
    first = materialize(named.groupBy("component").agg(F.min("_first").alias("_original")), "secret-originals")
    return named.join(first, "component").select("_print", "_original")


def value_owners(found: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """``value, repositories, owners``: how many distinct ones hold each candidate value; NULLs are one of them."""
    each = found.select(F.coalesce(repository.cast("string"), F.lit("")).alias("_r"), F.coalesce(owner.cast("string"), F.lit("")).alias("_o"),
                        F.explode("_spans.value").alias("value")).distinct()
    # Distinct pairs are reduced in steps, so that a value found everywhere is never gathered in one task.
    owners = each.select("value", "_o").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("owners"))
    repositories = each.select("value", "_r").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("repositories"))
    return owners.join(repositories, "value")


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", key: str = "doc_id") -> DataFrame:
    """``key`` and ``spans`` of every document, spans with ``kind, start, end`` and ``example``.

    Spans of the base kinds are always there; others only if their value isn't a
    published example, which ``EXAMPLE_OWNERS`` owners or ``EXAMPLE_REPOSITORIES``
    repositories have.  Of a document and its copies, one counts.
    Documents without candidates, or without text, have no spans.  A key on several
    rows gives as many rows.
    """
    found = with_candidates(docs.select(F.col(key).cast("long").alias(key), F.col(repository).alias("_repository"),
                                        F.col(owner).alias("_owner"), "text"))
    found = materialize(found.withColumn("_n", F.monotonically_increasing_id()), "secret-candidates")
    holding = found.where(F.size("_spans") > 0).join(materialize(originals(found), "secret-originals"), "_print")
    known = materialize(value_owners(holding, F.col("_original._repository"), F.col("_original._owner")), "secret-owners")
    example = (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    spans = found.select("_n", F.explode("_spans").alias("s")).withColumn("value", F.col("s.value")).join(known, "value") \
        .where(F.col("s.kind").isin(BASE) | ~example)
    listed = spans.groupBy("_n").agg(F.array_sort(F.collect_list(F.struct(
        "s.start", "s.rank", "s.end", "s.kind", example.alias("example"), "owners", "repositories"))).alias("spans"))
    empty = F.array().cast(listed.schema["spans"].dataType)
    return found.select(key, "_n").join(listed, "_n", "left").select(key, F.coalesce("spans", empty).alias("spans"))


def listed_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_spans(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with ``mark`` in place of its spans; spans that overlap are replaced as one."""
    place = lambda s, end: F.struct(s["start"].alias("start"), end.alias("end"))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def merge(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(place(last, F.greatest(last["end"], span["end"]))))
        return F.when((F.size(done) > 0) & (span["start"] < last["end"]), joined).otherwise(F.concat(done, F.array(place(span, span["end"]))))

    merged = F.aggregate(spans, none, merge)
    after = lambda i: F.coalesce(F.get(merged["end"], i - 1), F.lit(0))
    until = lambda i: F.coalesce(F.get(merged["start"], i), F.char_length(text))
    between = F.transform(F.sequence(F.lit(0), F.size(merged)), lambda i: F.substr(text, after(i) + 1, until(i) - after(i)))
    return F.array_join(between, mark)
