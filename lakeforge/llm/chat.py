"""Turn conversations into token ids with a loss mask, and back.

Each turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three marks
are reserved ids after the tokenizer's own and are put between separately
encoded segments, so no text can produce them. Where a text contains ``<|``,
a backslash goes in between (one more if there are some already), so the
formatted string can't be misread either; reading takes one away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, tokenizer.get_vocab_size()


def assemble(tokenizer, reserved: int, roles: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns' ids in one array, whether each counts in the loss, and where each turn begins.

    The texts of assistants count and nothing else does. The mask is a running
    sum over +1 where such a text begins and -1 where it ends.
    """
    segments = [s for pair in zip(roles, texts) for s in pair]
    encoded = [e.ids for e in tokenizer.encode_batch_fast([escape(s) for s in segments], add_special_tokens=False)]
    spliced, lengths = [], []
    for role, text in zip(encoded[::2], encoded[1::2]):
        spliced += [[reserved], role, [reserved + 1], text, [reserved + 2]]
        lengths += [1, len(role), 1, len(text), 1]
    ends = np.cumsum(lengths, dtype=np.int64)
    text_begins, text_ends = ends[2::5], ends[3::5]
    learned = np.array([r == "assistant" for r in roles], np.int8)
    steps = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int8)
    np.add.at(steps, text_begins, learned)
    np.add.at(steps, text_ends, -learned)
    begins = np.concatenate([[0], ends[4::5]])
    return np.array([i for s in spliced for i in s], np.int32), np.cumsum(steps)[:-1] > 0, begins


def format_conversations(turns: DataFrame, tokenizer_file: str, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row (conversation, start, tokens, loss) per turn.

    Put in the order of ``start``, the token count of the turns before, the
    rows of a conversation are its token ids and loss mask; it need not fit
    into one row or one task's memory. NULL roles and texts are empty. Turns with
    equal numbers (NULL comes first) follow by role and tokens; repeated rows stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, reserved = _tokenizer(tokenizer_file)
        for batch in batches:
            roles, texts = (batch[c].fill_null("").to_pylist() for c in ("role", "text"))
            ids, loss, begins = assemble(tokenizer, reserved, roles, texts)
            offsets = pa.array(begins, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["conversation"], batch["turn"], batch["role"], pa.ListArray.from_arrays(offsets, pa.array(ids)),
                 pa.ListArray.from_arrays(offsets, pa.array(loss))],
                ["conversation", "turn", "role", "tokens", "loss"],
            )

    named = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    kinds = ", ".join(f"{c} {named.schema[c].dataType.simpleString()}" for c in ("conversation", "turn", "role"))
    encoded = named.mapInArrow(encode, f"{kinds}, tokens array<int>, loss array<boolean>")
    before = Window.partitionBy("conversation").orderBy("turn", "role", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.size("tokens")).over(before), F.lit(0))
    return encoded.select(F.col("conversation").alias(conversation), start.alias("start"), "tokens", "loss")


def read_turns(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``role`` and ``text`` as read from the tokens of each turn, ``learned`` (the
    text under the loss mask) and ``formatted``, the turn as a string with its marks."""

    @F.arrow_udf("struct<role:string,text:string,learned:string,formatted:string>")
    def read(tokens: pa.Array, loss: pa.Array) -> pa.Array:
        tokenizer, reserved = _tokenizer(tokenizer_file)
        rows = []
        for ids, mask in zip(tokens, loss):
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            parting = int(np.nonzero(ids == reserved + 1)[0][0])
            parts = [ids[1:parting], ids[parting + 1 : -1], ids[mask & (ids < reserved)]]
            role, text, learned = tokenizer.decode_batch([p.tolist() for p in parts], skip_special_tokens=False)
            whole = MARKS[0] + role + MARKS[1] + text + MARKS[2]
            rows.append({"role": unescape(role), "text": unescape(text), "learned": unescape(learned), "formatted": whole})
        return pa.array(rows, pa.struct([(c, pa.string()) for c in ("role", "text", "learned", "formatted")]))

    return formatted.withColumn("_read", read("tokens", "loss")).select("*", "_read.*").drop("_read")


def conversation_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation of ``read_turns``: its number of turns, and lengths and
    SHA-256 digests of its turns and of its text under the loss mask.

    A digest needs its conversation in order, so each is read by one task, but
    turn by turn: a very long one takes time and no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, n, said, learned, chars, size = None, 0, hashlib.sha256(), hashlib.sha256(), 0, 0
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if n and row["conversation"] != current:
                    done.append((current, n, said.hexdigest(), chars, learned.hexdigest(), size))
                    n, said, learned, chars, size = 0, hashlib.sha256(), hashlib.sha256(), 0, 0
                current, n = row["conversation"], n + 1
                said.update(f"{row['role']}\n{row['text']}\n".encode())
                learned.update(row["learned"].encode())
                chars, size = chars + len(row["learned"]), size + len(row["formatted"])
            yield as_batch(done)
        if n:
            yield as_batch([(current, n, said.hexdigest(), chars, learned.hexdigest(), size)])

    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    rows = turns.select(F.col(conversation).cast("long").alias("conversation"), "start", "role", "text", "learned", "formatted")
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "start")
    schema = "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInArrow(digest, schema).withColumnRenamed("conversation", conversation)
