"""Brute-force reference implementations of the corpus reports, computed from (doc_id, text) rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

SECRET_PATTERNS = {
    "assign": r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def lowered(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


@cache
def library_tokenizer(name="word_bpe_49k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text, name="word_bpe_49k.json"):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def compute_contamination(docs, benchmark_items, ngram_size=13):
    def split_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        if item_words := split_words(text):
            for start in range(max(len(item_words) - ngram_size + 1, 1)):
                ngram_index[item_words[start : start + ngram_size]].add(item_id)
    for doc_id, text in docs:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        yield doc_id, len(words), len(hit_positions), len(matched_ids), digest, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def round_trips(docs):
    for doc_id, text in docs:
        ids = token_ids(text)
        decoded = library_tokenizer().decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)


def token_stream(docs):
    offset = 0
    for doc_id, text in sorted(docs):
        ids = [*token_ids(text), 2]
        yield doc_id, offset, len(ids), zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in ids)
        )
        offset += len(ids)


def _span_report(doc_id, spans, kinds):
    counts = Counter(kind for kind, _, _ in spans)
    return (
        doc_id,
        *(counts[kind] for kind in kinds),
        sha256(",".join(":".join(map(str, span)) for span in spans)),
    )


def secrets(docs):
    def is_valid_match(kind, match):
        return (
            len(match[2]) >= 8
            if kind == "assign"
            else len(match[0]) >= {"access": 16, "hex": 32}[kind]
        )

    for doc_id, text in docs:
        spans = [
            (kind, *match.span())
            for kind, pattern in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if is_valid_match(kind, match)
        ]
        yield _span_report(
            doc_id, sorted(spans, key=lambda span: span[1]), SECRET_PATTERNS
        )


def personal_data(docs):
    def is_valid_match(kind, matched_text):
        digits = re.sub("[^0-9]", "", matched_text)
        if kind == "ip":
            return all(int(octet) <= 255 for octet in matched_text.split("."))
        if kind == "card":
            luhn_digits = "".join(
                str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
            )
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    for doc_id, text in docs:
        spans = [
            (kind, *match.span())
            for kind, pattern in PII_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if is_valid_match(kind, match[0])
        ]
        yield _span_report(doc_id, spans, PII_PATTERNS)


def quality_measures(docs):
    for doc_id, text in docs:
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_word_count = len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for j in range(3)
            }
        )
        symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
        yield doc_id, len(words), len("".join(words)), symbol_count, len(lines) - len(
            set(lines)
        ), repeated_word_count, failed


def repeated_passages(docs, length=50):
    docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_doc_id_by_passage = {}
    for doc_id, data in sorted(doc for doc in docs if doc[0] is not None):
        for start in range(len(data) - length + 1):
            min_doc_id_by_passage.setdefault(data[start : start + length], doc_id)
    for doc_id, data in docs:
        duplicate_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - length + 1):
            if min_doc_id_by_passage[data[start : start + length]] < doc_id:
                duplicate_mask[start : start + length] = b"\1" * length
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), sum(duplicate_mask), len(
            re.findall(b"\1+", duplicate_mask)
        ), sha256(deduplicated)


def near_duplicates(docs, size=4):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (doc_id, text) in enumerate(docs):
        words = tuple(split_on_whitespace(lowered(text)))
        shingle_sets.append(
            {
                words[start : start + size]
                for start in range(max(len(words) - size + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[i] if doc_id is not None else ():
            inverted_index[shingle].append(i)
    clusters = {doc_id: {doc_id} for doc_id, _ in docs}
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = clusters[docs[a][0]] | clusters[docs[b][0]]
            clusters.update(dict.fromkeys(merged, merged))
    for (doc_id, _), shingles in zip(docs, shingle_sets):
        yield doc_id, len(shingles), min(clusters[doc_id]), doc_id == min(
            clusters[doc_id]
        )
