"""Fully synthetic labelled examples for bootstrapping a PII tagger without annotated data.

Names and filler words are sampled from the same syllables, so the tagger cannot memorize the names.
It has to learn from their context and propagate labels between mentions.
"""

import random
import re

Span = tuple[str, int, int]

_SYLLABLES = "ba be bri ca cho da del do é fa fen ga gu ha il ka ko la lin lo ma mü na nor pe ra ros sa ti ul va zo"
_COMMON_WORDS = """a an and are as at be by for from in is it me my of on or that the this to was we with you
    der die das den ein und von mit ist nicht zu le la les de du et est un une par pour el los en con por que y es"""

# Templates that introduce PII, in English, German, French and Spanish.
_INTRODUCTION_TEMPLATES = """Mr. {last}|Mrs. {last}|Ms. {last}|Dr. {last}|Prof. {full}|Mr {full}|Ms. {full}|Dr. {full}
    |Dear {first},|Dear {full},|Hi {first},|my name is {full}|My name is {first}|Name: {full}|please contact {full}
    |signed by {full}|written by {full}|Author: {full}|Regards, {full}|Sincerely, {full}|patient {full}
    |{full} <{email}>|{full} was born|Herr {last}|Frau {full}|ich heiße {full}|Monsieur {last}|Madame {full}
    |Mme {last}|je m'appelle {full}|Señor {last}|Señora {full}|Sra. {last}|me llamo {full}|lives at {street}
    |Address: {street}|ship to {street}|{street}|Adresse: {rue}|habite {rue}|vive en {calle}|username: {account}
    |user {account}|login {account}|follow {handle}|{handle}"""

# Repeat mentions with no context cues of their own.
_MENTION_TEMPLATES = "{last}|{last}|{first}|{full}|{last}'s|{shouted}|{account}"

# Hard negatives: phrases that resemble PII but are not labelled.
_HARD_NEGATIVE_TEMPLATES = """{Word}|{Word}|{Word}|{Word} {Other}|{Word} {Other}|{Word}'s|{WORD}|{WORD}!|{Word},|{Word}.|in {Word}
    |by {Word}|by {Word} {Other}|is {Word}|is {Word} {Other}|the {Word} {Other}|at {Word}|{number}|{long}
    |{number} {Word}|{Word} {number}|{Word} {email}|{email}|{word}.{word}|{word}{number}|the name of|contact the
    |the street|user {word}|dear {word}|{Word}: {Other}|was written in {word}|the patient {word}|A. {Word}
    |{Word} #{Other}|{WORD}|{Word}'s|{word}%|{word}/{word}|{WORD}{word}|{word}_{word}"""

_STREET_KINDS = ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard")
_SLOT_PATTERN = re.compile(r"{(\w+)}")
_SLOT_LABELS = {
    **dict.fromkeys(("first", "last", "full", "shouted"), "name"),
    **dict.fromkeys(("street", "rue", "calle"), "address"),
    **dict.fromkeys(("account", "handle"), "username"),
}
_INTRODUCING_SLOTS = {
    "first": {"first", "full"},
    "last": {"last", "full"},
    "shouted": {"last", "full"},
}


def generate_labelled_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate texts with their (kind, start, end) spans. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    slot_values = _generate_slot_values(rng)
    phrases = rng.sample(_split_templates(_INTRODUCTION_TEMPLATES), rng.randint(0, 4))
    introduced_slots = set(_SLOT_PATTERN.findall("".join(phrases)))
    mentions = [
        phrase
        for phrase in _split_templates(_MENTION_TEMPLATES)
        for slot in _SLOT_PATTERN.findall(phrase)
        if introduced_slots & _INTRODUCING_SLOTS.get(slot, {slot})
    ]
    phrases += rng.choices(mentions, k=rng.randint(0, 2) if mentions else 0)
    for hard_negative in rng.choices(
        _split_templates(_HARD_NEGATIVE_TEMPLATES), k=rng.randint(2, 5)
    ):
        phrases.append(
            " ".join([hard_negative] * (rng.randint(2, 9) if rng.random() < 0.1 else 1))
        )
    phrases += [_random_filler(rng) for _ in range(rng.randint(1, 3))]
    rng.shuffle(phrases)

    text, spans = "", []
    for phrase in phrases:
        prefix, suffix = (
            [_random_filler(rng) for _ in range(rng.randint(0, 2))] for _ in range(2)
        )
        comma = "," if phrase.endswith("}") and rng.random() < 0.15 else ""
        sentence = " ".join([*prefix, phrase + comma, *suffix]).rstrip(",")
        sentence = sentence[0].upper() + sentence[1:] + rng.choice((". ", ". ", ".\n"))
        for i, part in enumerate(_SLOT_PATTERN.split(sentence)):
            if i % 2 and part in _SLOT_LABELS:
                spans.append(
                    (_SLOT_LABELS[part], len(text), len(text) + len(slot_values[part]))
                )
            text += slot_values[part] if i % 2 else part
    return text, spans


def _generate_slot_values(rng: random.Random) -> dict[str, str]:
    first, last, street_name, negative_word, other_word, word = (
        _random_word(rng).capitalize() for _ in range(6)
    )
    number = str(rng.randint(1, 999))
    return {
        "first": first,
        "last": last,
        "full": f"{first} {last}",
        "shouted": last.upper(),
        "email": f"{word.lower()}@example.com",
        "street": f"{number} {street_name} {rng.choice(_STREET_KINDS)}",
        "rue": f"{number} rue {street_name}",
        "calle": f"Calle {street_name} {number}",
        "account": rng.choice(
            (f"{first}_{last}", f"{last}{number}", f"{first}.{last}")
        ).lower(),
        "handle": f"@{first}{last}".lower(),
        "Word": negative_word,
        "WORD": negative_word.upper(),
        "Other": other_word,
        "word": word.lower(),
        "number": number,
        "long": str(rng.getrandbits(50)),
    }


def _split_templates(templates: str) -> list[str]:
    return [template.strip() for template in templates.split("|")]


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES.split(), k=rng.randint(3, 4)))


def _random_filler(rng: random.Random) -> str:
    word = (
        rng.choice(_COMMON_WORDS.split()) if rng.random() < 0.5 else _random_word(rng)
    )
    return word + "," * (rng.random() < 0.08)
