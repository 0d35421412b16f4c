"""Chat formatting on the level of token ids, and reading formatted conversations back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cratedigger.llm.tokenizer import Tokenizer

# The marks of the template; each is one reserved id after the vocabulary, in this order.
MARKS = ("<|turn|>", "<|says|>", "<|end|>")
# Strings that chat templates in wide use treat as control sequences.
CONTROL = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
ESCAPE = "\x10"
ESCAPED = re.compile("|".join(map(re.escape, (ESCAPE, *CONTROL))))
UNESCAPED = re.compile(f"{ESCAPE}({ESCAPE}?)")


def escape(text: str) -> str:
    """Put ESCAPE after the first character of each control string and each ESCAPE, so that none is left."""
    return ESCAPED.sub(lambda found: found[0][0] + ESCAPE + found[0][1:], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return UNESCAPED.sub(r"\1", text)


def format_conversations(turns: DataFrame, tokenizer: Tokenizer, learn_role: str = "assistant") -> DataFrame:
    """One row per turn: (conv_id, turn_index, first_token, input_ids, loss_mask).

    ``turns`` has conv_id, turn, role and text. A turn becomes ``<|turn|>role<|says|>text<|end|>``,
    where the marks are reserved ids and role and text are encoded on their own, so nothing in a
    text can merge with a mark or pass for one. Control strings in a text are escaped as well,
    for readers that turn ids into text first. The loss mask covers the text of ``learn_role``
    and the mark that ends it. ``first_token`` is the number of ids before the turn in its
    conversation; the rows of a conversation, joined in order, are its input.

    Turns are ordered by ``turn``, null first, then role and text; a null role or text is
    empty; rows with a null conv_id are one conversation; other columns are ignored. The rows of a
    conversation stand together and in order in one partition, but are handled one batch at a time, so
    a conversation of any length fits.
    """
    begin, says, end = range(tokenizer.size, tokenizer.size + len(MARKS))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, index, tokens = object(), 0, 0
        for batch in batches:
            conversations = batch.column("conv_id").to_pylist()
            roles = [x or "" for x in batch.column("role").to_pylist()]
            texts = [x or "" for x in batch.column("text").to_pylist()]
            heads = tokenizer.encode([escape(x) for x in roles])
            bodies = tokenizer.encode([escape(x) for x in texts])
            flat, indexes, firsts, lengths = [], [], [], []
            for conversation, head, body in zip(conversations, heads, bodies, strict=True):
                if conversation != current:
                    current, index, tokens = conversation, 0, 0
                flat += (begin, *head, says, *body, end)
                indexes.append(index)
                firsts.append(tokens)
                lengths.append(len(head) + len(body) + 3)
                index, tokens = index + 1, tokens + lengths[-1]
            ends = np.cumsum(lengths)
            learned = np.array([role == learn_role for role in roles])
            # +1 where learning starts and -1 where it stops: the running sum is the mask.
            steps = np.zeros(len(flat) + 1, dtype=np.int8)
            steps[(ends - np.array([len(body) + 1 for body in bodies]))[learned]] += 1
            steps[ends[learned]] -= 1
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield pa.record_batch([
                batch.column("conv_id"), pa.array(indexes, pa.int64()), pa.array(firsts, pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(np.cumsum(steps[:-1], dtype=np.int8))),
            ], ["conv_id", "turn_index", "first_token", "input_ids", "loss_mask"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(assemble, f"conv_id {kind}, turn_index long, first_token long, "
                                        "input_ids array<int>, loss_mask array<tinyint>")


def read_conversations(formatted: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """One row per conversation, read back from the ids and masks that ``format_conversations`` returned.

    ``turns_sha256`` is the digest of role, newline, text, newline for each turn; ``loss_chars``
    and ``loss_sha256`` measure the text under the loss mask; ``formatted_chars`` is the length
    of the conversation as text with its marks and escapes. Pass the rows as they were returned,
    without another shuffle: turns are read in the order in which they stand.
    """
    begin, says, end = range(tokenizer.size, tokenizer.size + len(MARKS))
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            columns = (batch.column(name) for name in ("conv_id", "turn_index", "input_ids", "loss_mask"))
            for conversation, index, ids, mask in zip(*columns, strict=True):
                if index.as_py() == 0:
                    if state:
                        done.append(closed(state))
                    state = [conversation.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = np.asarray(ids.values), np.asarray(mask.values)
                split = int(np.flatnonzero(ids == says)[0])
                role, text = tokenizer.decode(ids[1:split].tolist()), tokenizer.decode(ids[split + 1: -1].tolist())
                state[1] += 1
                state[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                learned = unescape(tokenizer.decode(ids[(mask == 1) & (ids < begin)].tolist()))
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(role) + len(text) + sum(map(len, MARKS))
            yield table(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if state:
            yield table([closed(state)], kind)

    def closed(state: list) -> list:
        return [x.hexdigest() if hasattr(x, "hexdigest") else x for x in state]

    def table(rows: list[list], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.record_batch([pa.array([row[i] for row in rows], kinds[i]) for i in range(6)], names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
