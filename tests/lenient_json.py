"""A slow, independent reader of lenient JSON used to check the Spark parse.

Accepts single- or double-quoted strings, a backslash before any character
(yielding that character, standard escapes decoded), numbers, NaN/Infinity,
true/false/null. Raises ``ValueError`` on anything else, text after the root
value included.
"""

from __future__ import annotations

_ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}


class _Reader:
    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in " \t\r\n":
            self.i += 1

    def value(self):
        self.ws()
        if self.i >= len(self.s):
            raise ValueError("end of input")
        c = self.s[self.i]
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "'\"":
            return self.string()
        for word, val in (("true", True), ("false", False), ("null", None), ("NaN", float("nan")),
                          ("Infinity", float("inf")), ("-Infinity", float("-inf"))):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return val
        return self.number()

    def obj(self):
        self.i += 1
        out: list[tuple[str, object]] = []
        self.ws()
        if self.s[self.i : self.i + 1] == "}":
            self.i += 1
            return out
        while True:
            self.ws()
            if self.s[self.i : self.i + 1] not in ("'", '"'):
                raise ValueError("key")
            key = self.string()
            self.ws()
            if self.s[self.i : self.i + 1] != ":":
                raise ValueError("colon")
            self.i += 1
            out.append((key, self.value()))
            self.ws()
            c = self.s[self.i : self.i + 1]
            self.i += 1
            if c == "}":
                return out
            if c != ",":
                raise ValueError("object")

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        if self.s[self.i : self.i + 1] == "]":
            self.i += 1
            return out
        while True:
            out.append(self.value())
            self.ws()
            c = self.s[self.i : self.i + 1]
            self.i += 1
            if c == "]":
                return out
            if c != ",":
                raise ValueError("array")

    def string(self):
        quote = self.s[self.i]
        self.i += 1
        buf = []
        while True:
            if self.i >= len(self.s):
                raise ValueError("unterminated")
            c = self.s[self.i]
            if c == quote:
                self.i += 1
                break
            if ord(c) < 32:
                raise ValueError("control character")
            if c == "\\":
                self.i += 1
                if self.i >= len(self.s):
                    raise ValueError("escape")
                e = self.s[self.i]
                if e == "u":
                    code = int(self.s[self.i + 1 : self.i + 5], 16)
                    self.i += 5
                    buf.append(chr(code))
                    continue
                buf.append(_ESCAPES.get(e, e))
                self.i += 1
                continue
            buf.append(c)
            self.i += 1
        text = "".join(buf)
        # Combine UTF-16 surrogate pairs written as two escapes.
        return text.encode("utf-16", "surrogatepass").decode("utf-16")

    def number(self):
        j = self.i
        if self.s[j : j + 1] == "-":
            j += 1
        while j < len(self.s) and (self.s[j].isdigit() or self.s[j] in ".eE+-"):
            j += 1
        token = self.s[self.i : j]
        if not token or token == "-":
            raise ValueError("value")
        self.i = j
        if any(ch in token for ch in ".eE"):
            return float(token)
        return int(token)


def loads(text: str):
    """Root value of ``text`` as Python data; objects are lists of (key, value) pairs."""
    reader = _Reader(text)
    value = reader.value()
    reader.ws()
    if reader.i < len(text):
        raise ValueError("text after the root value")
    return value
