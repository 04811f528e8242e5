"""Personal data and credentials in texts.

Exact patterns find e-mail addresses, IP addresses, card and phone numbers. What
they miss, credentials and contact details in unusual writing, is found by a
semi-Markov conditional random field: it scores whole candidate segments by their
shape, digits and surroundings and chooses the boundaries and kinds of a passage's
segments together. It learns from made-up details that are written into sampled
texts of the corpus, so that ordinary numbers there count as harmless.
"""

from __future__ import annotations

import random
import re
from math import exp, log1p
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 1000  # texts that the model learns from, at most
SAMPLE_CHARS = 20_000  # in each of them
PATTERN_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("contact", "secret")
KINDS = PATTERN_KINDS + LEARNED_KINDS

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SEGMENT_TOKENS = 14
WEIGHTS = 1 << 15
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]|_")
_HINT = re.compile(r"[0-9@]+|\b[Dd][Oo][Tt]\b|[A-Z]{12}")  # every segment holds one of these
_AROUND = 60
_CREDENTIAL = re.compile(r"""(?i)(?:password|passwd|pwd|secret|token|api[_ -]?key)["']?\s{0,3}[=:]\s{0,3}["']?([^\s"',;]{8,})|\b(AKIA[0-9A-Z]{16})\b""")
_CLASSES = re.compile(r"([A-Z]+)|([^\W\d_]+)|([0-9]+)|(\s+)")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses. They are found from each @, since a search for names takes too long in texts without blanks."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        domain, name = _DOMAIN.match(text, at), _NAME.match(text[end:at][::-1]).end()
        if domain and name:
            found.append((at - name, domain.end()))
            end = domain.end()
        else:
            end = at + 1
        at = text.find("@", end)
    return found


def patterns(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the exact patterns find, by kind and then by place."""
    found = [("email", start, end) for start, end in emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def passages(text: str) -> list[list[tuple[int, int]]]:
    """Token spans of the passages that may hold segments: the surroundings of digits, @, a spelled-out dot and long capitals."""
    found: list[list[int]] = []
    for hint in _HINT.finditer(text):
        start, end = max(hint.start() - _AROUND, 0), min(hint.end() + _AROUND, len(text))
        if found and start <= found[-1][1]:
            found[-1][1] = end
        else:
            found.append([start, end])
    for k, window in enumerate(found):
        while window[0] > (found[k - 1][1] if k else 0) and text[window[0] - 1].isalnum():
            window[0] -= 1
        while window[1] < len(text) and text[window[1]].isalnum():
            window[1] += 1
    return [[m.span() for m in _TOKEN.finditer(text, start, end)] for start, end in found]


def _shape(text: str) -> str:
    return _CLASSES.sub(lambda m: "Aa0 "[m.lastindex - 1], text)


def features(text: str, tokens: list[tuple[int, int]], first: int, last: int) -> list[int]:
    """Weights that speak for or against tokens ``first`` to ``last`` as one segment."""
    whole = text[tokens[first][0]:tokens[last][1]]
    digits, shape = sum(c.isdigit() for c in whole), _shape(whole)
    before = [text[slice(*tokens[i])].lower() for i in range(max(first - 3, 0), first)]
    after = text[slice(*tokens[last + 1])] if last + 1 < len(tokens) else ""
    glued = (tokens[first][0] > 0 and not text[tokens[first][0] - 1].isspace(), tokens[last][1] < len(text) and not text[tokens[last][1]].isspace())
    mixed, size = min(shape.count("a0") + shape.count("0a") + shape.count("A0") + shape.count("0A"), 6), min(len(whole).bit_length(), 8)
    words = "".join(w for w in re.findall(r"[a-z]+|@|\.", whole.lower()) if w in ("at", "dot", "@", "."))
    found = ["all", f"shape {shape[:16]}", f"digits {min(digits, 24)}", f"mixed {mixed} {size}", f"mixed {mixed} {last == first}", f"words {words[:12]}",
             f"words {words[:12]} {last - first}", f"after {_shape(after)[:3]} {glued[1]}", f"glued {glued}", f"ends {shape[0]}{shape[-1]} {glued}",
             f"before {before[-1] if before and not before[-1].isalnum() else ''}", *[f"near {w}" for w in before[-3:]]]
    return [crc32(f.encode()) % WEIGHTS for f in found]


def segments(text: str, tokens: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int, list[int]]]:
    """(first, last, features) of each candidate: tokens of one line that hold a hint and nothing ``taken``, in the order of their last token."""
    free = [not any(s < end and start < e for s, e in taken) for start, end in tokens]
    hints = [bool(_HINT.search(text[start:end])) for start, end in tokens]
    found = []
    for last in range(len(tokens)):
        hinted = False
        for first in range(last, max(last - SEGMENT_TOKENS, -1), -1):
            if not free[first] or first < last and "\n" in text[tokens[first][1]:tokens[first + 1][0]]:
                break
            hinted = hinted or hints[first]
            if hinted and text[tokens[first][0]].isalnum() | (text[tokens[first][0]] == "(") and tokens[last][1] - tokens[first][0] >= 8:
                found.append((first, last, features(text, tokens, first, last)))
    return found


def _plus(a: float, b: float) -> float:
    return max(a, b) + log1p(exp(-abs(a - b)))


class SegmentModel:
    """Weights of the random field, one row for each learned kind. Tokens outside segments score 0."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(LEARNED_KINDS), WEIGHTS))

    def learn(self, examples: list[tuple[int, list, dict]], rounds: int = 8, rate: float = 0.3, decay: float = 1e-4) -> None:
        """Gradient ascent on the likelihood of (number of tokens, candidates, true kind by (first, last))."""
        draw, seen = random.Random(5), np.full_like(self.weights, 1e-2)
        for _ in range(rounds):
            draw.shuffle(examples)
            for size, candidates, truth in examples:
                scores = [self.weights[:, near].sum(axis=1).tolist() for _, _, near in candidates]
                ahead, behind = [0.0] * (size + 1), [0.0] * (size + 1)
                by_end, by_start = [[] for _ in range(size)], [[] for _ in range(size)]
                for (first, last, _), score in zip(candidates, scores):
                    by_end[last].append((first, score))
                    by_start[first].append((last, score))
                for i in range(size):
                    ahead[i + 1] = ahead[i]
                    for first, score in by_end[i]:
                        for s in score:
                            ahead[i + 1] = _plus(ahead[i + 1], ahead[first] + s)
                for i in reversed(range(size)):
                    behind[i] = behind[i + 1]
                    for last, score in by_start[i]:
                        for s in score:
                            behind[i] = _plus(behind[i], behind[last + 1] + s)
                for (first, last, near), score in zip(candidates, scores):
                    for kind, s in enumerate(score):
                        change = (truth.get((first, last)) == kind) - exp(min(ahead[first] + s + behind[last + 1] - ahead[size], 0.0))
                        if abs(change) > 1e-3:
                            seen[kind, near] += change * change
                            self.weights[kind, near] += rate * (change / np.sqrt(seen[kind, near]) - decay * self.weights[kind, near])

    def find(self, text: str, taken: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
        """(kind, start, end) of the most likely segments, none of which touches a ``taken`` span."""
        found = []
        for tokens in passages(text):
            near = [span for span in taken if tokens and span[0] < tokens[-1][1] and tokens[0][0] < span[1]]
            best, step = [0.0] * (len(tokens) + 1), [None] * (len(tokens) + 1)
            candidates, at = segments(text, tokens, near), 0
            for i in range(len(tokens)):
                best[i + 1] = best[i]
                while at < len(candidates) and candidates[at][1] == i:
                    first, _, weights = candidates[at]
                    score = self.weights[:, weights].sum(axis=1)
                    kind = int(score.argmax())
                    if best[first] + score[kind] > best[i + 1]:
                        best[i + 1], step[i + 1] = best[first] + float(score[kind]), (first, kind)
                    at += 1
            i = len(tokens)
            while i:
                if step[i]:
                    first, kind = step[i]
                    found.append((LEARNED_KINDS[kind], tokens[first][0], tokens[i - 1][1]))
                    i = first
                else:
                    i -= 1
        return sorted(found)


def harmless_number(draw: random.Random) -> str:
    """Invented years, dates, times, prices, measures, versions and plain numbers."""
    n = lambda top: str(draw.randint(1, top))
    year, years = str(draw.randint(1000, 2100)), draw.choice([" to ", "-", " and ", "/"])
    return draw.choice([
        year, year + years + str(draw.randint(1000, 2100)) + draw.choice([", " + n(99), "", " or " + n(999)]), f"{n(28)}.{n(12)}.{year}",
        f"{year}-{draw.randint(10, 12)}-{draw.randint(10, 28)}", f"{n(23)}:{draw.randint(10, 59)}", f"{n(28)} May {year} for {n(9)}", f"{n(999)}.{draw.randint(10, 99)}",
        f"{n(99)},{draw.randint(100, 999)},{draw.randint(100, 999)}", f"{n(9)}.{n(20)}.{n(20)}", n(10 ** draw.randint(1, 12)), f"{n(40)} x {n(40)} x {n(40)} cm",
        f"{n(99)}, {n(99)}, {n(99)}, {n(99)}", f"page {n(900)} of {n(900)}", f"at {n(12)} on {n(30)}"])


def made_up_detail(draw: random.Random) -> tuple[str, str, str]:
    """(kind, words before it, detail): an invented contact in unusual writing or an invented credential."""
    letters = lambda low, high, of="abcdefghijklmnoprstuvwz": "".join(draw.choices(of, k=draw.randint(low, high)))
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    if draw.random() < 0.5:
        name, host, end = letters(3, 9) + draw.choice(["", "." + letters(2, 8), number(2), "." + number(2)]), letters(3, 9), draw.choice(["com", "org", "net", "de"])
        at, dot = draw.choice([(" at ", " dot "), (" (at) ", "."), ("[at]", "[dot]"), (" @ ", "."), (" at ", "."), (" AT ", " DOT ")])
        area, rest = number(3), (number(3), number(4))
        detail = draw.choice([name + at + host + dot + end, f"({area}) {rest[0]}-{rest[1]}", f"{area}-{rest[0]}-{rest[1]}", f"0{area} {rest[0]}{rest[1]}"])
        return "contact", draw.choice(["", "", "contact ", "mail ", "call ", "phone: ", "tel. "]), detail
    digits, upper = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    detail = draw.choice([letters(16, 40, digits + "abcdef"), "AKIA" + letters(16, 16, draw.choice([digits + upper, upper])), letters(20, 40, digits + upper + upper.lower())])
    lead = draw.choice(["", "password=", "token = \"", "api_key: ", "secret=", "key ", "pwd: "])
    return "secret", lead, detail + ('"' if lead.endswith('"') else "")


def practice(texts: list[str], seed: int = 3) -> list[tuple[int, list, dict]]:
    """Training examples: passages of the texts as they are, and pieces of them with a made-up detail or a harmless number each.

    Credentials that stand in the texts with their usual names or prefixes count as such.
    """
    draw, labelled = random.Random(seed), []
    for text in texts:
        for tokens in passages(text)[:20]:
            if tokens and len(tokens) < 400:
                piece = text[tokens[0][0]:tokens[-1][1]]
                labelled.append((piece, [("secret", *m.span(m.lastindex)) for m in _CREDENTIAL.finditer(piece)]))
    draw.shuffle(labelled)
    labelled = labelled[:SAMPLE]
    for k in range(SAMPLE):
        text = draw.choice(texts) if texts else ""
        cut = draw.randint(0, max(len(text) - 80, 0))
        words = re.sub(r"[0-9@]", "", text[cut:cut + 80]).split()[1:-1]
        kind, lead, detail = made_up_detail(draw) if k % 2 else ("", "", harmless_number(draw))
        before = "".join(w + " " for w in words[:len(words) // 2]) + lead
        labelled.append((before + detail + draw.choice([" ", ". ", ", "]) + " ".join(words[len(words) // 2:]),
                         [(kind, len(before), len(before) + len(detail.rstrip('"')))] if kind else []))
    examples = []
    for piece, details in labelled:
        taken = [(start, end) for _, start, end in patterns(piece)]
        for tokens in passages(piece):
            first, last = ({token[side]: i for i, token in enumerate(tokens)} for side in (0, 1))
            truth = {(first[start], last[end]): LEARNED_KINDS.index(kind) for kind, start, end in details if start in first and end in last}
            candidates = segments(piece, tokens, taken)
            if candidates:
                examples.append((len(tokens), candidates, truth))
    return examples


def fit_segments(documents: DataFrame) -> SegmentModel:
    """A model that has learned from at most ``SAMPLE`` different texts of ``text``, those with the smallest hashes.

    Only texts of up to ``SAMPLE_CHARS`` characters that hold a digit or an @ are
    drawn. Without any, the model knows made-up details only.
    """
    digest = F.xxhash64("text")
    rows = documents.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= SAMPLE_CHARS)).select("text", digest.alias("digest"))
    last = rows.select("digest").distinct().orderBy("digest").limit(SAMPLE).agg(F.max("digest")).first()[0]
    texts = [r["text"] for r in rows.where(F.col("digest") <= F.lit(last)).dropDuplicates(["digest"]).orderBy("digest").collect()]
    model = SegmentModel()
    model.learn(practice(texts))
    return model


def private_spans(text: str, model: SegmentModel) -> Column:
    """What a text column holds: array<struct<kind, start, end, learned>>, by kind in the order of ``KINDS`` and then by place.

    Offsets count characters, the end is exclusive. ``learned`` is false for what
    the exact patterns find; those spans always stay and may overlap across kinds.
    NULL and empty texts hold nothing.
    """
    weights = model.weights

    @F.pandas_udf("array<struct<kind string, start int, end int, learned boolean>>")
    def found(texts: pd.Series) -> pd.Series:
        own = SegmentModel()
        own.weights = weights
        rows = []
        for t in texts:
            exact = patterns(t) if t else []
            learned = own.find(t, [(start, end) for _, start, end in exact]) if t else []
            rows.append([{"kind": k, "start": s, "end": e, "learned": more} for spans, more in ((exact, False), (learned, True)) for k, s, e in spans])
        return pd.Series(rows, dtype=object)

    return found(F.col(f"`{text}`"))
