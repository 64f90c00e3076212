"""Remove every stretch of text that also stands earlier in the corpus, by sorting suffixes.

Sorting all suffixes of a corpus at once is out of the question, and most need no
sorting: text that occurs once has no equal. So suffixes meet by content:

1. Every string of ``length`` bytes has an anchor, the 37-byte string in it with the
   least hash. Equal strings have equal anchors, so only strings whose anchor occurs at
   least twice in the corpus can repeat. One shuffle of hashes finds these anchors.
2. The text around each repeated anchor (a segment: all strings with this anchor) goes to
   the shard of the anchor's hash. Equal segments are collapsed in each task beforehand,
   so a passage that many documents share costs a shard one copy for each task. Where it
   begins and ends, segments also hold each document's own text and differ. So the
   segments of very frequent anchors are split into their strings, each of which goes to
   the shard of its own hash and needs no sorting: no anchor can fill a shard.
3. A shard is dealt out on disk by further bits of the anchors until a group fits into
   memory. The suffixes of a group's segments are sorted by induction
   (:mod:`claimlens.llm.suffix_sort`). Neighbours with ``length`` bytes in common are
   equal strings; all but the earliest are repeats.
4. Repeats are stored by document, and each task cuts those of its own documents.
   Whole texts are never shuffled.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.arrays import mapped_array, shared_parts, summed, write_array
from claimlens.llm.suffix_sort import sorted_suffixes
from claimlens.llm.texts import Block, blocks, lists, mixed

LENGTH, ANCHOR = 100, 37
#: Segments that a task gathers before it collapses and sends them.
SEGMENTS_AT_ONCE = 200_000
#: Anchors that occur more often have their segments split into strings.
FREQUENT = 10_000
#: Bytes of segments that a shard sorts at once; sorting takes some 20 times as much memory.
SORTED_AT_ONCE = 1 << 24
#: Bits of the anchor by which a larger group is dealt out.
DEALT_BITS = 4
#: What is sent of a segment: the hashes of its anchor, its bytes and its document, the
#: document's id (null ids come last), where it starts in the text, and its size. A
#: single string of a frequent anchor has its content for an anchor, and no text is sent.
SEGMENT = np.dtype([("anchor", "u8"), ("content", "u8"), ("document", "u8"), ("id", "i8"), ("start", "i8"), ("size", "i8")])
SPAN = np.dtype([("document", "u8"), ("start", "i8"), ("end", "i8")])
CHUNK = "part long, segments binary, texts binary, spans binary"


def segments(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each anchor, and from where to where the strings that have it reach."""
    window = length - ANCHOR + 1
    starts = np.arange(max(len(block.data) - ANCHOR + 1, 0))
    hashes = block.hashes(starts, starts + ANCHOR)
    least = hashes >> np.uint64(32) << np.uint64(32) | starts.astype(np.uint64)  # of equal hashes, the first
    size = 1
    while 2 * size <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = np.minimum(least[: size - window], least[window - size:])
    fits = np.ones(len(least) + length, bool)
    for end in block.bounds[1:]:
        fits[max(end - length + 1, 0): end] = False
    string = np.flatnonzero(fits[: len(least)])
    if not len(string):
        return np.zeros(0, np.uint64), string, string
    anchor = (least[string] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (string[1:] != string[:-1] + 1)))
    # least hashes are small numbers; mixed again, they spread evenly over the parts
    return mixed(hashes[anchor[new]]), string[new], string[np.append(new[1:], len(string)) - 1] + length


def _documents(block: Block, ids: np.ndarray) -> np.ndarray:
    """A hash of each row's id and text: rows equal in both share their repeats."""
    return mixed(block.hashes(block.bounds[:-1], block.bounds[1:]) + mixed(ids.astype(np.uint64)))


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def _joined(texts: np.ndarray, starts: np.ndarray, sizes: np.ndarray, at_once: int = 1 << 20) -> np.ndarray:
    """The given stretches of ``texts`` one after the other."""
    ends = np.cumsum(sizes)
    out = np.empty(int(sizes.sum()), np.uint8)
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(out), at_once)), len(sizes)))
    for low, high in zip(cuts[:-1], cuts[1:]):
        shift = np.repeat(starts[low:high] - (ends[low:high] - sizes[low:high]), sizes[low:high])
        place = slice(ends[low] - sizes[low], ends[high - 1])
        out[place] = texts[np.arange(place.start, place.stop) + shift]
    return out


def split_frequent(block: Block, anchor: np.ndarray, start: np.ndarray, end: np.ndarray, frequent: np.ndarray,
                   length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, content, start and end of the segments, with each ``frequent`` one replaced by its strings."""
    pieces = np.where(frequent, end - start - length + 1, 1)
    of = np.repeat(np.arange(len(anchor)), pieces)
    start = start[of] + np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    end = np.where(frequent[of], start + length, end[of])
    content = block.hashes(start, end)
    return np.where(frequent[of], content, anchor[of]), content, start, end


def _text_sizes(found: np.ndarray) -> np.ndarray:
    """How many bytes of text are sent with each segment."""
    return np.where(found["anchor"] == found["content"], 0, found["size"])


def _part_of(found: np.ndarray, texts: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some of the segments with their texts."""
    sizes = _text_sizes(found)
    return found[own], _joined(texts, (np.cumsum(sizes) - sizes)[own], sizes[own])


def anchor_groups(pieces: Iterator[tuple[np.ndarray, np.ndarray]], used: int, at_once: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Segments and their texts in groups of up to ``at_once`` bytes; those with equal anchors stay together.

    What does not fit is dealt to unnamed temporary files by the bits of the anchor that
    follow the ``used`` first ones, and each file is grouped in turn.
    """
    held, size, files = [], 0, []

    def deal() -> None:
        found, texts = (np.concatenate(x) for x in zip(*held))
        number = found["anchor"] << np.uint64(used) >> np.uint64(64 - DEALT_BITS)
        for k in np.unique(number).tolist():
            own, text = _part_of(found, texts, np.flatnonzero(number == k))
            files[k].write(np.array([len(own), len(text)]).tobytes() + own.tobytes())
            files[k].write(text.data)
        held.clear()

    for piece in pieces:
        held.append(piece)
        size += piece[0].nbytes + piece[1].nbytes
        if size > at_once and used + DEALT_BITS <= 64:
            files = files or [tempfile.TemporaryFile() for _ in range(1 << DEALT_BITS)]
            deal()
            size = 0
    if held and files:
        deal()
    elif held:
        yield tuple(np.concatenate(x) for x in zip(*held))
    for file in files:
        with file:
            file.seek(0)
            yield from anchor_groups(_stored(file), used + DEALT_BITS, at_once)


def _stored(file) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    while head := file.read(16):
        rows, size = np.frombuffer(head, np.int64).tolist()
        yield np.frombuffer(file.read(rows * SEGMENT.itemsize), SEGMENT), np.frombuffer(file.read(size), np.uint8)


def _collapsed(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which segments are the earliest of their content, and which repeat one that starts earlier.

    Rows that are equal in id, start and content are neither earlier nor later than each
    other: the others of the earliest are in neither result, unless their document differs.
    """
    order = np.lexsort((found["document"], found["start"], found["id"], found["content"], found["anchor"]))
    own = found[order]
    new = np.append(True, (own["content"][1:] != own["content"][:-1]) | (own["anchor"][1:] != own["anchor"][:-1]))[: len(own)]
    earliest = own[np.flatnonzero(new)[np.cumsum(new) - 1]]
    tied = (own["id"] == earliest["id"]) & (own["start"] == earliest["start"])
    other = np.append(True, own["document"][1:] != own["document"][:-1])[: len(own)]
    return order[tied & (new | other)], order[~tied]


def _spans(found: np.ndarray) -> np.ndarray:
    out = np.empty(len(found), SPAN)
    out["document"], out["start"], out["end"] = found["document"], found["start"], found["start"] + found["size"]
    return out


def _repeats(found: np.ndarray, texts: np.ndarray, length: int) -> np.ndarray:
    """Spans of the strings in a shard's segments that also stand in an earlier segment."""
    # segments that are alone with their anchor have nothing to be compared with, and single strings are compared already
    several = np.flatnonzero(np.isin(found["anchor"], _twice(found["anchor"])) & (found["anchor"] != found["content"]))
    own, texts = _part_of(found, texts, several)
    sizes = own["size"]
    ends = np.cumsum(sizes + 1) - 1
    data = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    kept = np.ones(len(data), bool)
    kept[ends] = False
    data[kept] = texts
    spans = [np.empty(0, SPAN)]
    for position, common in sorted_suffixes(data, ends, length):
        segment = np.searchsorted(ends, position)
        string = np.cumsum(common < length)
        whole = np.flatnonzero(ends[segment] - position >= length)
        segment, string = segment[whole], string[whole]
        start = own["start"][segment] + position[whole] - (ends[segment] - sizes[segment])
        order = np.lexsort((start, own["id"][segment], string))
        ids, at, string = own["id"][segment][order], start[order], string[order]
        new = np.flatnonzero(np.append(True, string[1:] != string[:-1])[: len(string)])
        earliest = np.repeat(new, np.diff(np.append(new, len(string))))
        later = np.flatnonzero((ids != ids[earliest]) | (at != at[earliest]))
        part = np.empty(len(later), SPAN)
        part["document"], part["start"], part["end"] = own["document"][segment][order][later], at[later], at[later] + length
        spans.append(part)
    return merged(np.concatenate(spans))


def _twice(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.unique(values[1:][values[1:] == values[:-1]])


def merged(spans: np.ndarray) -> np.ndarray:
    """The union of each document's spans, as maximal runs in order."""
    spans = spans[np.lexsort((spans["start"], spans["document"]))]
    if not len(spans):
        return spans
    number = np.cumsum(np.append(False, spans["document"][1:] != spans["document"][:-1]))
    far = int(spans["end"].max()) + 1
    reach = np.maximum.accumulate(spans["end"] + number * far)
    first = np.flatnonzero(np.append(True, spans["start"][1:] + number[1:] * far > reach[:-1]))
    out = spans[first]
    last = np.append(first[1:], len(spans)) - 1
    out["end"] = reach[last] - number[last] * far
    return out


def _table(part: np.ndarray, **arrays: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """One row for each part, with the elements of each array that belong to it (given with their parts)."""
    parts = np.unique(part)
    columns = {"part": pa.array(parts.astype(np.int64))}
    for name, (values, of) in arrays.items():
        order = np.argsort(of, kind="stable")
        values, cuts = values[order], np.searchsorted(of[order], np.append(parts, parts[-1:] + np.uint64(1)))
        columns[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
    return pa.table(columns)


def _column(rows: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(c.as_py() for c in rows.column(name)), dtype)


def remove_repeats(documents: DataFrame, *, length: int = LENGTH, key: str = "doc_id", text: str = "text",
                   out: str = "repeats") -> DataFrame:
    """Add ``out``: the ``spans`` of bytes removed from the text's UTF-8 and the bytes ``kept``.

    A byte is removed if a string of ``length`` bytes that covers it also starts earlier:
    in a document with a smaller id (null ids come last), or before it in the same one.
    Strings are judged on the input and never cross texts. Rows that share an id and a
    text count as one document, and a null text is empty. Ids are whole numbers.
    """
    spark = documents.sparkSession
    bits, folder = shared_parts(spark, "repeats")
    shift = np.uint64(64 - bits)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                held.append(segments(block, length)[0])
                size += len(held[-1])
                if size > 4 * SEGMENTS_AT_ONCE:
                    yield from hashes(held)
                    held, size = [], 0
        if size:
            yield from hashes(held)

    def hashes(held: list[np.ndarray]) -> list[pa.RecordBatch]:
        found = np.concatenate(held)
        once, _, counts = summed(found, np.ones(len(found), np.int64))
        return _table(once >> shift, hashes=(once, once >> shift), counts=(counts.astype(np.uint32), once >> shift)).to_batches()

    def repeated(rows: pa.Table) -> pa.Table:
        number = rows.column("part")[0].as_py()
        found, _, counts = summed(_column(rows, "hashes", np.uint64), _column(rows, "counts", np.uint32).astype(np.int64))
        write_array(folder, f"frequent-{number}", found[counts > FREQUENT])
        found = found[counts > 1]
        write_array(folder, f"anchors-{number}", found)
        return pa.table({"n": pa.array([len(found)])})

    (documents.select(text).mapInArrow(anchors, "part long, hashes binary, counts binary").groupBy("part").applyInArrow(repeated, "n long")
     .agg(F.sum("n")).collect())

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, kept = [], 0, {}
        for batch in batches:
            ids = _ids(batch.column(0))
            for block in blocks(batch.column(1)):
                anchor, start, end = segments(block, length)
                known = _known(folder, "anchors", anchor, shift, kept)
                anchor, start, end = anchor[known], start[known], end[known]
                frequent = np.zeros(len(anchor), bool)
                frequent[_known(folder, "frequent", anchor, shift, kept)] = True
                anchor, content, start, end = split_frequent(block, anchor, start, end, frequent, length)
                row = np.searchsorted(block.bounds, start, "right") - 1
                found = np.empty(len(anchor), SEGMENT)
                own = ids[block.first: block.first + block.rows]
                found["anchor"], found["content"], found["size"] = anchor, content, end - start
                found["document"], found["id"], found["start"] = _documents(block, own)[row], own[row], start - block.bounds[row]
                held.append((found, _joined(block.data, start, _text_sizes(found))))
                size += len(found)
                if size > SEGMENTS_AT_ONCE:
                    yield from collapse(held)
                    held, size = [], 0
        if size:
            yield from collapse(held)

    def collapse(held: list) -> list[pa.RecordBatch]:
        found, texts = (np.concatenate(x) for x in zip(*held))
        early, late = _collapsed(found)
        early = early[np.argsort(found["anchor"][early] >> shift, kind="stable")]
        done = merged(_spans(found[late]))
        sent, texts = _part_of(found, texts, early)
        part = sent["anchor"] >> shift
        return _table(np.append(part, done["document"] >> shift), segments=(sent, part), spans=(done, done["document"] >> shift),
                      texts=(texts, np.repeat(part, _text_sizes(sent)))).select(
                          ["part", "segments", "texts", "spans"]).to_batches()

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []

        def pieces() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in batches:
                for row in range(batch.num_rows):
                    one = batch.slice(row, 1)
                    done.append(_column(one, "spans", SPAN))
                    yield _column(one, "segments", SEGMENT), _column(one, "texts", np.uint8)
        for found, texts in anchor_groups(pieces(), bits, SORTED_AT_ONCE):
            early, late = _collapsed(found)
            done += [_spans(found[late]), _repeats(*_part_of(found, texts, early), length)]
            spans = merged(np.concatenate(done))
            done.clear()
            yield from _table(spans["document"] >> shift, spans=(spans, spans["document"] >> shift)).to_batches()

    def store(rows: pa.Table) -> pa.Table:
        spans = merged(_column(rows, "spans", SPAN))
        write_array(folder, f"spans-{rows.column('part')[0].as_py()}", spans)
        return pa.table({"n": pa.array([len(spans)])})

    (documents.select(key, text).mapInArrow(gather, CHUNK).groupBy("part").applyInArrow(sort, "part long, spans binary")
     .groupBy("part").applyInArrow(store, "n long").agg(F.sum("n")).collect())

    @F.arrow_udf("struct<spans: array<struct<start: long, end: long>>, kept: binary>")
    def cut(keys: pa.Array, texts: pa.Array) -> pa.Array:
        ids, stored, counts, spans, kept = _ids(keys), {}, [np.zeros(0, int)], [np.empty(0, SPAN)], []
        for block in blocks(texts):
            document = _documents(block, ids[block.first: block.first + block.rows])
            for row, one in enumerate(document):
                part = int(one >> shift)
                if part not in stored:
                    stored[part] = mapped_array(folder, f"spans-{part}", SPAN)
                low, high = np.searchsorted(stored[part]["document"], [one, one + np.uint64(1)])
                own = np.array(stored[part][low:high])
                body = block.data[block.bounds[row]: block.bounds[row + 1]]
                edges = np.concatenate([[0], np.stack([own["start"], own["end"]], axis=1).ravel(), [len(body)]])
                kept.append(b"".join(body[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                counts.append([len(own)])
                spans.append(own)
        spans = np.concatenate(spans)
        pairs = pa.StructArray.from_arrays([pa.array(spans["start"]), pa.array(spans["end"])], ["start", "end"])
        return pa.StructArray.from_arrays([lists(pairs, np.concatenate(counts)), pa.array(kept, pa.binary())], ["spans", "kept"])
    return documents.withColumn(out, cut(F.col(key).cast("long"), F.col(text)))


def _known(folder: str, name: str, hashes: np.ndarray, shift: np.uint64, kept: dict) -> np.ndarray:
    """Where the given anchors are among those stored under a name."""
    order = np.argsort(hashes)
    wanted = hashes[order]
    parts, first = np.unique(wanted >> shift, return_index=True)
    known = np.zeros(len(hashes), bool)
    for part, a, b in zip(parts.tolist(), first, np.append(first[1:], len(wanted))):
        if (name, part) not in kept:
            kept[name, part] = mapped_array(folder, f"{name}-{part}", np.uint64)
        stored = kept[name, part]
        if len(stored):
            at = np.minimum(np.searchsorted(stored, wanted[a:b]), len(stored) - 1)
            known[order[a:b]] = stored[at] == wanted[a:b]
    return np.flatnonzero(known)
