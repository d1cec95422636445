"""Reply-ordered conversations from messages that quote one another.

Mail-style replies repeat what they answer in lines that start with ``>``, one mark per level. Each
run of lines with the same depth is a passage. Passages and the paragraphs that people wrote
themselves are normalised and hashed, and a quoted passage is linked to the earliest earlier message
of the same conversation that wrote it. If none wrote it as a whole, as when a reply quotes two lines
of a paragraph, the message that wrote most of its lines and sentences is its source. A reply's parent
is the source of its least deeply quoted passage. Messages that quotations join form a thread; sorted by thread and turn, answers stand with
what they answer, and training text holds each passage once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

_MARKS = re.compile(r"^((?:[ \t]*>)+)[ \t]?")
_INTRO = re.compile(r"^(?:on\b.*\bwrote|am\b.*\bschrieb.*|le\b.*\ba écrit|el\b.*\bescribió)\s*:$", re.I)
_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"(?<=[.!?…])\s+|(?<=[。！？])")
#: A line or sentence of so many words tells by itself where part of a passage comes from. Shorter ones
#: are common; they do so if together they make up half of the passage.
PART_WORDS = 4


def passages(text: str) -> tuple[str, list[tuple[int, str]]]:
    """What a message says itself, and its quoted passages as (depth, text) in order.

    Lines of the kind "On Monday A wrote:" right before a quotation belong to it and are dropped.
    """
    own, quoted, depth_before, gap = [], [], 0, False
    for line in text.splitlines():
        marks = _MARKS.match(line)
        depth = marks[1].count(">") if marks else 0
        if depth:
            rest = line[marks.end() :]
            if not depth_before:
                while own and not own[-1].strip():
                    own.pop()
                if own and _INTRO.match(own[-1].strip()):
                    own.pop()
                while own and not own[-1].strip():
                    own.pop()
                gap = True
            if depth == depth_before and rest.strip():
                quoted[-1][1].append(rest)
            elif depth != depth_before or rest.strip():
                quoted.append((depth, [rest]))
            # An empty quoted line ends a passage as an empty line ends a paragraph.
            depth_before = depth if rest.strip() else -1
        else:
            # One empty line stands where a quotation stood.
            if line.strip() or not gap:
                own += [""] * gap + [line]
                gap = False
            depth_before = 0
    kept = [(d, "\n".join(lines)) for d, lines in quoted if "".join(lines).strip()]
    return "\n".join(own).strip(), kept


def digest(passage: str) -> bytes | None:
    """A hash of a passage's words; wrapping, case and punctuation do not matter."""
    found = _WORD.findall(passage.lower())
    return hashlib.blake2b(" ".join(found).encode("utf-8", "replace"), digest_size=16).digest() if found else None


def parts(text: str) -> list[str]:
    """The lines of a text, and its sentences with wrapped lines joined."""
    sentences = [s for p in re.split(r"\n\s*\n", text) for s in _SENTENCE_END.split(" ".join(p.split()))]
    return text.split("\n") + sentences


def _quotation(depth: int, passage: str, name: bytes) -> dict:
    """A quoted passage with its parts; the passage as a whole outweighs all of them together."""
    sizes = {h: len(_WORD.findall(p)) for p in parts(passage) if (h := digest(p))}
    size = len(_WORD.findall(passage))
    sizes[name] = 3 * size
    return {"depth": depth, "digest": name, "size": size, "parts": [{"part": h, "words": n} for h, n in sizes.items()]}


def thread(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each message without its quotations, linked to the message that it answers.

    Returns the four given columns, ``n_quotes`` (quoted passages), ``n_linked`` (distinct ones whose
    source was found), ``parent_turn`` (the message answered: the source of the least deeply quoted
    passage, of several the latest; null if nothing was linked) and ``thread_turn`` (the first message
    of its thread, itself if it answers none). Reply order is by conversation, ``thread_turn``, turn.

    Only earlier turns can be a source. Repeated rows of a message stay and share its links. A null
    text says nothing; a message without a conversation or turn links to nothing.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.select(messages[conversation].alias("c"), messages[turn].alias("t"), messages[role].alias("role"), messages[text].cast("string").alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}

    part = pa.struct([("part", pa.binary()), ("words", pa.int64())])
    quotations = pa.list_(pa.struct([("depth", pa.int32()), ("digest", pa.binary()), ("size", pa.int64()), ("parts", pa.list_(part))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, quotes, wrote = [], [], []
            for message in batch.column(3).to_pylist():
                said, quoted = passages(message or "")
                own.append(said)
                quotes.append([_quotation(d, q, h) for d, q in quoted if (h := digest(q))])
                # A quotation may hold a whole message, one of its paragraphs or a part of one.
                wrote.append(list({h for p in [said, *re.split(r"\n\s*\n", said), *parts(said)] if (h := digest(p))}))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(own, pa.string()), pa.array(quotes, quotations), pa.array(wrote, pa.list_(pa.binary()))],
                names=["c", "t", "role", "said", "quotes", "wrote"],
            )

    parsed = rows.mapInArrow(run, f"c {kinds['c']}, t {kinds['t']}, role {kinds['role']}, said string, quotes array<struct<depth:int,digest:binary,size:bigint,parts:array<struct<part:binary,words:bigint>>>>, wrote array<binary>").checkpoint()

    quoted = parsed.where("c is not null and t is not null").select("c", "t", F.explode("quotes").alias("q")).select("c", "t", "q.depth", "q.digest", "q.size", F.inline("q.parts")).distinct()
    # The first message that wrote a passage is its source, so a passage has one row per conversation.
    written = parsed.where("c is not null and t is not null").select("c", "t", F.explode("wrote").alias("part")).groupBy("c", "part").agg(F.min("t").alias("source"))
    links = (
        quoted.join(written, ["c", "part"]).where("source < t")
        .groupBy("c", "t", "depth", "digest", "size", "source").agg(F.sum("words").alias("words"), F.max("words").alias("longest"))
        .where((F.col("longest") >= PART_WORDS) | (2 * F.col("words") >= F.col("size")))
        .groupBy("c", "t", "depth", "digest").agg(F.min(F.struct(F.negative("words").alias("w"), "source"))["source"].alias("source"))
        .groupBy("c", "t")
        .agg(F.count_distinct("digest").alias("linked"), F.min(F.struct("depth", F.negative("source").alias("s"))).alias("best"))
        .select("c", "t", "linked", F.negative("best.s").alias("parent"))
    )
    links = links.checkpoint()
    done = parsed.join(links, ["c", "t"], "left").join(_first_messages(links.select("c", "t", "parent")), ["c", "t"], "left")
    return done.select(
        F.col("c").alias(conversation), F.col("t").alias(turn), F.col("role").alias(role), F.col("said").alias(text),
        F.size("quotes").alias("n_quotes"), F.coalesce("linked", F.lit(0)).cast("int").alias("n_linked"),
        F.col("parent").alias("parent_turn"), F.coalesce("first", "t").alias("thread_turn"),
    )


def _first_messages(parents: DataFrame) -> DataFrame:
    """Follow each reply's parents to the first message of its thread.

    Every round doubles the distance covered, so a chain of n replies takes log2(n) rounds.
    """
    reached = parents.select("c", "t", F.col("parent").alias("first"))
    while True:
        further = reached.select("c", F.col("t").alias("first"), F.col("first").alias("next"))
        joined = reached.join(further, ["c", "first"], "left")
        reached = joined.select("c", "t", F.coalesce("next", "first").alias("first"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if reached.where("moved").isEmpty():
            return reached.drop("moved")
        reached = reached.drop("moved")
