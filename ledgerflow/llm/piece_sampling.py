"""Sampled SentencePiece segmentations without replacement, and their decoding.

All ways to cut a text into vocabulary pieces form a lattice. Adding Gumbel noise to the
log-probability of every path and taking the best k gives k distinct segmentations, drawn
without replacement. The search never lists the paths: it takes the best path, splits what is
left into regions that leave that path at one step, draws each region's best noisy score under
the bound of its parent, and goes on with the best region.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.common import read_table, text_chunks
from ledgerflow.llm.repeats import powers, text_bytes

FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Random numbers set aside for each unit of a text.
TURNS = 1 << 32
#: The top 18 bits of a code tell most strings that are no piece.
HINT = np.uint64(64 - 18)


def noise(key: np.ndarray, draw: int, step: np.ndarray) -> np.ndarray:
    """Repeatable uniform numbers for (row key, draw, step), strictly between 0 and 1."""
    x = key.astype(np.uint64) + FACTOR * (step.astype(np.uint64) * np.uint64(64) + np.uint64(draw + 1))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(np.float64) / (1 << 52) + 2.0 ** -54


class Pieces:
    """A SentencePiece vocabulary as byte strings with unigram probabilities.

    A byte-pair model ranks its pieces instead of weighing them; piece r gets a weight of
    1 / (r + 10), as word frequencies fall with rank. Single bytes are the last resort.
    """

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.ids, texts = [], []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            text = bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            texts.append(b"" if special else text)
            if not special and (text.strip(b" ") or text == b" "):
                self.ids.append(i)
        self.text = pa.array(texts, pa.binary())
        weight = np.array([1e-6 if model.is_byte(i) else 1 / (n + 10) for n, i in enumerate(self.ids)])
        self.ids = np.array(self.ids)
        self.log_weight = np.log(weight / weight.sum())
        by_length: dict[int, dict[int, int]] = {}
        for n, i in enumerate(self.ids):
            code = sum((b + 1) * pow(int(FACTOR), k, 1 << 64) for k, b in enumerate(texts[i])) % (1 << 64)
            by_length.setdefault(len(texts[i]), {})[code] = n  # a character's piece replaces its byte
        self.tables = {}
        for length, rows in sorted(by_length.items()):
            codes = np.array(list(rows), dtype=np.uint64)
            order = np.argsort(codes, kind="stable")
            hint = np.zeros(1 << 18, dtype=bool)
            hint[codes >> HINT] = True
            self.tables[length] = codes[order], np.array(list(rows.values()))[order], hint


@functools.lru_cache(maxsize=1)
def load_pieces(model_path: str) -> Pieces:
    return Pieces(model_path)


class Lattice:
    """All segmentations of the distinct units ``data[begins[i]:begins[i + 1]]``, however long.

    ``edge`` arrays are sorted by their begin; ``share`` is the chance to go on with an edge
    from its begin, given everything that may follow.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, begins: np.ndarray):
        n, units = len(data), len(begins) - 1
        unit = np.repeat(np.arange(units), np.diff(begins))
        left = begins[1:][unit] - np.arange(n)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(FACTOR, max(n, 1))[:n], out=sums[1:])
        back = powers(np.uint64(pow(int(FACTOR), -1, 1 << 64)), max(n, 1))
        found = []
        at = np.arange(n)
        for length, (codes, which, hint) in pieces.tables.items():
            at = at[left[at] >= length]
            code = (sums[at + length] - sums[at]) * back[at]
            maybe = np.flatnonzero(hint[code >> HINT])
            code = code[maybe]
            place = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            hit = codes[place] == code
            found.append((at[maybe[hit]], np.full(hit.sum(), length), which[place[hit]]))
        begin, length, piece = (np.concatenate(x) for x in zip(*found))
        # Backward sums of all continuations, as logarithms: those of a long unit leave the range
        # of a float. A unit has one place more than bytes: its end.
        order = np.argsort(begin, kind="stable")
        distance = left[begin[order]]
        order = order[np.argsort(distance.astype(np.min_scalar_type(int(left.max(initial=0)))), kind="stable")]
        begin, length, piece = begin[order], length[order], piece[order]
        source = begin + unit[begin]
        target, gain = source + length, pieces.log_weight[piece]
        value = np.zeros(n + units)
        heads = np.flatnonzero(np.diff(source, prepend=-1))
        stops = np.append(np.flatnonzero(np.diff(left[begin[heads]], prepend=0)), len(heads))
        edges = np.append(heads, len(begin))
        for i, j in zip(stops[:-1], stops[1:]):
            a, b = edges[i], edges[j]
            gain[a:b] += value[target[a:b]]
            value[source[heads[i:j]]] = np.logaddexp.reduceat(gain[a:b], heads[i:j] - a)
        log_share = gain - value[source]
        share = np.exp(log_share)
        order = np.argsort(begin + (1 - share) / 2)  # the likeliest edge comes first
        self.begin, self.length, self.piece, self.share = begin[order], length[order], piece[order], share[order]
        total = np.cumsum(self.share)
        self.first = np.append(0, np.cumsum(np.bincount(self.begin, minlength=n)))
        base = np.append(0.0, total)[self.first[self.begin]]
        self.until = self.begin + np.minimum(total - base, 1.0)
        self.until[self.first[1:] - 1] = self.begin[self.first[1:] - 1] + 1.0
        self.log_share = log_share[order]
        self.closes = self.length == left[self.begin]

    def walk(self, start: np.ndarray, key: np.ndarray, draw: int, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each ``start`` to its unit's end: the edges, and whose they are."""
        edges, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        who, at, turn = np.arange(len(start)), start.copy(), 0
        while len(who):
            u = noise(key[who], draw, step[who] * TURNS + turn)
            edge = self.first[at]
            other = np.flatnonzero(u >= self.share[edge])
            edge[other] = np.searchsorted(self.until, at[other] + u[other])
            edges.append(edge)
            owners.append(who)
            at = at + self.length[edge]
            more = ~self.closes[edge]
            who, at, turn = who[more], at[more], turn + 1
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(edges)[order], owner[order]


def below(bound: float, log_mass: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The best noisy score of regions with the given mass, none above ``bound``."""
    with np.errstate(divide="ignore", over="ignore"):
        return -np.logaddexp(-bound, np.log(-np.log(u)) - log_mass)


def leave(lattice: Lattice, path: np.ndarray, since: int, barred: frozenset[int], bound: float,
          key: np.ndarray, draw: int, most: int) -> list[tuple]:
    """The ``most`` best regions that leave ``path`` at one of its steps from ``since`` on.

    Each is (score, step, edges barred at that step, path). The search takes one region a
    sample, so it never needs more of them.
    """
    log_share = lattice.log_share[path]
    log_before = (np.cumsum(log_share) - log_share)[since:]
    rest = 1 - lattice.share[path[since:]]
    if barred:
        rest[0] -= lattice.share[list(barred)].sum()
    open_ = np.flatnonzero(rest > 1e-12)
    u = noise(np.full(len(open_), key), draw + 32, since + open_)
    scores = below(bound, log_before[open_] + np.log(rest[open_]), u)
    return [(float(scores[i]), since + int(open_[i]),
             frozenset([int(path[since + open_[i]])]) | (frozenset() if open_[i] else barred), path)
            for i in np.argsort(-scores)[:most]]


def sample_chunk(pieces: Pieces, text: pa.Array, key: np.ndarray, k: int) -> list[list[tuple]]:
    """For each text, up to ``k`` tuples (piece ids, log-probability, noisy score, inclusion)."""
    spaced = pc.split_pattern(pc.binary_join_element_wise(" ", pc.fill_null(text, ""), ""), " ")
    offsets = spaced.offsets.to_numpy()
    first = np.zeros(len(spaced.values), dtype=bool)
    first[offsets[:-1]] = True
    row = np.repeat(np.arange(len(text)), np.diff(offsets))[~first]
    marked = pc.binary_join_element_wise(" ", spaced.values.filter(pa.array(~first)), "").cast(pa.binary())
    coded = marked.dictionary_encode()
    data, begins = text_bytes(coded.dictionary)
    lattice = Lattice(pieces, data, begins)
    unit_start = begins[coded.indices.to_numpy()]
    unit = np.arange(len(row)) - np.searchsorted(row, np.arange(len(text)))[row]
    edges, owner = lattice.walk(unit_start, key[row], 0, unit)
    stops = np.searchsorted(row[owner], np.arange(len(text) + 1))
    units = np.searchsorted(row, np.arange(len(text) + 1))
    everyone = np.arange(len(text))
    bounds = -np.log(-np.log(noise(key, 63, np.zeros(len(text)))))
    taken = [[(edges[stops[i]:stops[i + 1]], bounds[i])] for i in everyone]
    regions = [leave(lattice, taken[i][0][0], 0, frozenset(), bounds[i], key[i], 0, k) for i in everyone]
    for draw in range(1, k):
        chances, turns, starts = noise(key, draw, np.full(len(text), 1 << 57)), [], []
        for i in everyone[[bool(r) for r in regions]]:
            score, step, barred, old = regions[i].pop(int(np.argmax([r[0] for r in regions[i]])))
            at = lattice.begin[old[step]]
            options = [e for e in range(lattice.first[at], lattice.first[at + 1]) if e not in barred]
            chance = np.cumsum(lattice.share[options])
            pick = options[min(int(np.searchsorted(chance, chance[-1] * chances[i])), len(options) - 1)]
            # Finish the unit that the new edge is in, then draw all later units afresh.
            done = int(lattice.closes[old[:step]].sum())
            later = unit_start[units[i] + done + 1:units[i + 1]]
            starts.append(later if lattice.closes[pick] else np.append(at + lattice.length[pick], later))
            turns.append((i, score, step, barred, old, pick))
        if not turns:
            break
        sizes = [len(x) for x in starts]
        fresh, owner = lattice.walk(np.concatenate(starts), np.repeat(key[[t[0] for t in turns]], sizes), draw,
                                    np.concatenate([np.arange(n) for n in sizes]))
        cuts = np.searchsorted(owner, np.cumsum([0, *sizes]))
        for (i, score, step, barred, old, pick), a, b in zip(turns, cuts[:-1], cuts[1:]):
            path = np.concatenate([old[:step], [pick], fresh[a:b]])
            regions[i] += leave(lattice, path, step, barred, score, key[i], draw, k)
            taken[i].append((path, score))
    results = []
    for found, left in zip(taken, regions):
        limit = max((r[0] for r in left), default=-np.inf)
        log_ps = [float(lattice.log_share[path].sum()) for path, _ in found]
        results.append([(pieces.ids[lattice.piece[path]], log_p, float(score),
                         float(-np.expm1(-np.exp(min(log_p - limit, 50.0)))))
                        for log_p, (path, score) in zip(log_ps, found)])
    return results


def decode(pieces: Pieces, ids: list[np.ndarray]) -> list[bytes]:
    """The text of each list of piece ids, without the blank that stands before every text."""
    data, begins = text_bytes(pieces.text.take(pa.array(np.concatenate(ids))))
    stops = begins[np.cumsum([0, *map(len, ids)])]
    return [data[a + 1:b].tobytes() for a, b in zip(stops[:-1], stops[1:])]


def sample_segmentations(docs: DataFrame, model_path: str, k: int = 2) -> DataFrame:
    """Up to ``k`` distinct segmentations of every whole ``text`` of ``docs(doc_id, text)``.

    One row per document and sample: ``doc_id``, ``sample`` (from 1, by falling noisy score),
    ``ids``, ``n_pieces``, ``log_prob`` (given the text), ``score`` (with noise), ``inclusion``
    (the chance that a segmentation this likely beats the best one left out) and ``exact``
    (decoding gives back the text). Draws depend on ``doc_id`` alone, so reruns agree and equal
    rows get equal samples. A NULL or empty text has one segmentation, the blank before it. A
    text with fewer than ``k`` segmentations returns all it has.
    """
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model_path)
        for part in text_chunks(batches, limit=1 << 20):
            key = (pc.fill_null(part.column("doc_id"), -1).to_numpy().astype(np.uint64) + np.uint64(1)) * FACTOR
            samples = sample_chunk(pieces, part.column("text"), key, k)
            texts = iter(decode(pieces, [ids for found in samples for ids, *_ in found]))
            rows = []
            for doc, text, found in zip(part.column("doc_id").to_pylist(), part.column("text"), samples):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                rows += [(doc, n + 1, ids.astype(np.int32), len(ids), log_p, score, inclusion, next(texts) == raw)
                         for n, (ids, log_p, score, inclusion) in enumerate(found)]
            kinds = [pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
                ["doc_id", "sample", "ids", "n_pieces", "log_prob", "score", "inclusion", "exact"])

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(
        sample, "doc_id long, sample int, ids array<int>, n_pieces long, log_prob double, score double, "
                "inclusion double, exact boolean")


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two segmentations of each document with ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    return sample_segmentations(read_table(spark, data_dir, "documents"),
                                os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
