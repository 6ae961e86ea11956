"""Candidates for personal data and secrets in a text, their features, and made-up examples to learn from."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from operator import ne

#: Kinds whose format alone decides, in the order in which spans at one place are listed.
FIXED_KINDS = ("email", "ip", "card", "phone")
#: Kinds for which the trained model decides.
LEARNED_KINDS = ("secret", "iban", "national_id")
KINDS = FIXED_KINDS + LEARNED_KINDS

#: What stands before and after the @ of an e-mail address.
MAILBOX = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Addresses start where a number starts, so each number is looked at once.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
HEX = set(string.hexdigits)

#: High-recall proposals for the learned kinds, each with a digit. They may overlap.
PROPOSALS = (
    ("secret", re.compile(r"[A-Za-z0-9_+/-]{12,}={0,2}")),
    ("secret", re.compile(r"(?<=[=:])[^\s\"']{7,}[^\s\"',;.)}\]]")),
    ("iban", re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?\b")),
    ("national_id", re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")),
)
NAMES = r"(?i:passw(?:or)?d|pwd|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key)"
SECRET_NAMES = re.compile(NAMES + r"\W*$")
#: The value after a secret's name; it needs no digit.
NAMED_VALUE = re.compile(NAMES + r"[\"']?\s*[=:][=>]?\s*[\"']?([^\s\"']{7,}[^\s\"',;.)}\]])")
ID_NAMES = re.compile(r"(?i)(?:ssn|social security|national id|tax id|iban|account|bank)\W*(?:number|no|is)?\W*$")


def passes_luhn(digits: str) -> bool:
    """Checksum of payment card numbers: double every second digit from the right, and add all digits up."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each mailbox, @ and domain with a dot, leftmost first. Looks out from each @, so long words cost no more than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = free + len(text[free:at].rstrip(MAILBOX))
        free = at + 1
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def fixed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of the kinds that format and checksum decide, leftmost first and without overlap within a kind."""
    yield from (("email", *span) for span in emails(text))
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c in string.digits for c in m[0]) <= 15:
                yield "phone", *m.span()


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Everything that may be a secret, bank account or national id."""
    if "=" in text or ":" in text:
        yield from (("secret", *m.span(1)) for m in NAMED_VALUE.finditer(text))
    if DIGIT.search(text):
        for kind, pattern in PROPOSALS:
            yield from ((kind, *m.span()) for m in pattern.finditer(text) if DIGIT.search(m[0]))


def iban_checks(value: str) -> bool:
    compact = value.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def describe(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate as numbers."""
    value, before = text[start:end], text[max(0, start - 24):start]
    n, counts = len(value), Counter(value)
    class_of = {c: "d" if c in string.digits else "u" if c.isupper() else "l" if c.islower() else "s" for c in counts}
    share = lambda kind: sum(k for c, k in counts.items() if class_of[c] == kind) / n
    classes = value.translate({ord(c): k for c, k in class_of.items()})
    return [
        float(KINDS.index(kind)), float(n), share("d"), share("u"), share("l"), share("s"),
        -sum(c / n * math.log2(c / n) for c in counts.values()),
        sum(map(ne, classes, classes[1:])) / n, float(counts.keys() <= HEX),
        float(bool(SECRET_NAMES.search(before))), float(bool(ID_NAMES.search(before))),
        float(before.rstrip("\"' ")[-1:] in ("=", ":")), float(before[-1:] in ("\"", "'")),
        float(kind == "iban" and iban_checks(value)),
    ]


def made_up_examples(count: int, seed: int) -> Iterator[tuple[str, str, int, int, int]]:
    """Invented texts with one candidate each: text, kind, start, end, and 1 if it is private.

    Every value is random; formats are those of common access keys, tokens, passwords, bank accounts and ids, and of
    harmless look-alikes such as file names, versions, dates, order numbers and long words.
    """
    rng = random.Random(seed)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    word = lambda: pick(string.ascii_lowercase, rng.randint(2, 9))
    alnum, upper = string.ascii_letters + string.digits, string.ascii_uppercase + string.digits

    def named() -> str:
        name = rng.choice(["password", "passwd", "pwd", "secret", "token", "api_key"])
        return name + rng.choice(["=", ": ", " = ", ":"]) + rng.choice(["", "", "\"", "'"])

    def account(valid: bool) -> str:
        body = pick(string.digits, 18)
        check = 98 - int("".join(str(int(c, 36)) for c in body + "DE00")) % 97
        return f"DE{check if valid else (check + rng.randint(1, 90)) % 97:02d}{body}"

    private = [
        lambda: ("secret", "", "AKIA" + pick(upper, 16)),
        lambda: ("secret", "", rng.choice(["ghp_", "sk_live_", "xoxb-"]) + pick(alnum, 32)),
        lambda: ("secret", rng.choice(["token = \"", "api_key: ", "secret='"]), pick("0123456789abcdef", 40)),
        lambda: ("secret", rng.choice(["password=", "pwd: ", "password: \""]), pick(alnum, rng.randint(10, 20))),
        lambda: ("secret", "password=", pick("0123456789abcdef", rng.randint(12, 24))),
        lambda: ("secret", named(), pick(rng.choice([alnum, string.ascii_letters, string.ascii_lowercase]), rng.randint(8, 16))),
        lambda: ("secret", named(), pick(string.ascii_lowercase, rng.randint(5, 9)) + pick(string.digits, rng.randint(3, 4))),
        lambda: ("secret", "", pick(alnum + "+/", rng.randint(36, 64))),
        lambda: ("iban", "", account(True)),
        lambda: ("national_id", rng.choice(["SSN ", "social security number ", ""]),
                 f"{pick('12345678', 3)}-{pick(string.digits[1:], 2)}-{pick(string.digits[1:], 4)}"),
    ]
    harmless = [
        lambda: ("secret", "", f"{word()}_{word()}_{rng.randint(1, 2030)}"),
        lambda: ("secret", "", f"20{pick('0123', 2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}T10"),
        lambda: ("secret", "", "ORD-" + pick(string.digits, 10)),
        lambda: ("secret", "", pick(string.digits, rng.randint(12, 20))),
        lambda: ("secret", rng.choice(["id=", "page=", "at: "]), pick(string.digits, rng.randint(8, 14))),
        lambda: ("secret", "", pick(string.ascii_lowercase, rng.randint(12, 30)) + pick(string.digits, 1)),
        lambda: ("secret", "", f"/{word()}/{word()}/{word()}{rng.randint(1, 99)}"),
        lambda: ("secret", "", f"{word().title()}-{word()}-{pick(string.digits, 3)}"),
        lambda: ("secret", named(), rng.choice(["*" * rng.randint(8, 12), f"<{word()}-{word()}-{word()}>", f"${{{word()}_{word()}_{word()}}}",
                                                f"get_{word()}_{word()}()"])),
        lambda: ("iban", "", account(False)),
    ]
    for i in range(count):
        label = i % 2
        kind, lead, value = rng.choice(private if label else harmless)()
        start = " ".join(word() for _ in range(rng.randint(0, 6))) + " " + lead
        yield f"{start}{value} {word()}", kind, len(start), len(start) + len(value), label
