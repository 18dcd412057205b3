"""Chat conversations as token sequences with a loss mask.

A turn is ``<|turn|>role<|text|>text<|end|>``. Role and text are encoded on
their own and the three markers are ids beyond the tokenizer's vocabulary, so
no text can ever produce a marker. So that the rendered text is unambiguous
too, marker openings within roles and texts are escaped, reversibly.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
# How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 50_000  # characters encoded at once; bounds the work on texts without any split
DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
          "formatted_chars long, n_tokens long, n_loss_tokens long")


def escape(text: str) -> str:
    r"""Doubles backslashes and breaks up ``<|``, so no marker is left."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\([\\|])", r"\1", text)


def tokenizer(held: dict) -> tiktoken.Encoding:
    """The byte-pair encoding of a broadcast rank file, built once in each Python worker."""
    if "encoding" not in held:
        pairs = (line.split() for line in held["ranks"].splitlines() if line)
        merges = {base64.b64decode(a): int(b) for a, b in pairs}
        held["encoding"] = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    return held["encoding"]


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    ids: list[int] = []
    for at in range(0, len(text), PIECE):
        ids += encoding.encode_ordinary(text[at:at + PIECE])
    return ids


def format_turns(turns: DataFrame, ranks: bytes, trained_role: str = "assistant", role_column: str = "role",
                 text_column: str = "text") -> DataFrame:
    """Adds ``tokens`` and ``loss_mask`` to each turn.

    A conversation's sequence is its turns' tokens in their order. The mask is
    1 for the tokens of the trained role's texts, markers excluded. Null roles
    and texts are empty. Existing columns of these names are replaced.
    """
    shared = turns.sparkSession.sparkContext.broadcast({"ranks": ranks})

    @F.arrow_udf("tokens array<int>, loss_mask array<tinyint>")
    def assemble(roles: pa.Array, texts: pa.Array) -> pa.Array:
        encoding = tokenizer(shared.value)
        turn, text, end = (encoding.n_vocab + k for k in range(3))
        ids, edges, offsets = [], [], [0]
        for role, said in zip(roles.to_pylist(), texts.to_pylist(), strict=True):
            ids += [turn, *encode(encoding, escape(role or "")), text]
            begin = len(ids)
            ids += [*encode(encoding, escape(said or "")), end]
            if role == trained_role:
                edges.append((begin, len(ids) - 1))
            offsets.append(len(ids))
        steps = np.zeros(len(ids) + 1, np.int32)
        for begin, stop in edges:
            steps[begin] += 1
            steps[stop] -= 1
        mask = np.cumsum(steps[:-1]).astype(np.int8)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(mask))],
            ["tokens", "loss_mask"])

    formatted = turns.withColumn("tokens", assemble(F.col(role_column), F.col(text_column)))
    return formatted.withColumns({"loss_mask": F.col("tokens.loss_mask"), "tokens": F.col("tokens.tokens")})


def read_turn(encoding: tiktoken.Encoding, tokens: list[int], mask: list[int]) -> tuple[str, str, str, int]:
    """Role, text, text under the mask and rendered length of one formatted turn."""
    turn, text, end = (encoding.n_vocab + k for k in range(3))
    middle = tokens.index(text)
    assert tokens[0] == turn and tokens[-1] == end, "not a formatted turn"
    plain = [encoding.decode_bytes(tokens[a:b]).decode() for a, b in ((1, middle), (middle + 1, len(tokens) - 1))]
    trained = encoding.decode_bytes([t for t, m in zip(tokens, mask, strict=True) if m]).decode()
    return unescape(plain[0]), unescape(plain[1]), unescape(trained), sum(map(len, (*MARKERS, *plain)))


def conversation_digests(turns: DataFrame, ranks: bytes) -> DataFrame:
    """One row per conversation, read back from its formatted tokens.

    Turns are ordered by ``turn``, then by role and text, nulls first; repeated
    rows are turns like any other, and rows with a null ``conv_id`` form one
    conversation. Digests run along with the sorted rows, so even a very long
    conversation is never held as a whole.
    """
    formatted = format_turns(turns.select("conv_id", "turn", "role", "text"), ranks)
    shared = turns.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, current, done = tokenizer(shared.value), None, []
        for batch in batches:
            for conv, tokens, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "tokens", "loss_mask")), strict=True):
                if current is None or conv != current["conv_id"]:
                    current = {"conv_id": conv, "turns": hashlib.sha256(), "loss": hashlib.sha256(), "n": np.zeros(5, int)}
                    done.append(current)
                role, text, trained, rendered = read_turn(encoding, tokens, mask)
                current["turns"].update(f"{role}\n{text}\n".encode())
                current["loss"].update(trained.encode())
                current["n"] += (1, len(trained), rendered, len(tokens), sum(mask))
            yield rows(done[:-1])
            done = done[-1:]
        yield rows(done)

    def rows(done: list[dict]) -> pa.RecordBatch:
        counts = np.array([d["n"] for d in done]).reshape(-1, 5).T
        turns_sha, loss_sha = (pa.array([d[k].hexdigest() for d in done], pa.string()) for k in ("turns", "loss"))
        n, loss_chars, rendered, tokens, trained = (pa.array(c.astype(np.int64)) for c in counts)
        return pa.RecordBatch.from_arrays(
            [pa.array([d["conv_id"] for d in done], pa.int64()), n, turns_sha, loss_chars, loss_sha, rendered, tokens, trained],
            [c.split()[0] for c in DIGEST.split(", ")])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "tokens", "loss_mask").mapInArrow(digest, DIGEST)
