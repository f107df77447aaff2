"""Parse PDFs into marks: the rectangles, lines and text runs drawn on each page.

This is the only PDF processing done in Python; Spark detects cells, rows and tables from the marks.
Streams may be raw or Flate-compressed, and are processed in chunks, so they can be any size. Text is
decoded with its font's ToUnicode CMap or a standard encoding, and is never guessed: any other glyph becomes
REPLACEMENT_CHAR, as does the bounding box of a form XObject that may contain text. Images are skipped.
"""

import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from registerflow.session import task_count

Matrix = Sequence[float]
REPLACEMENT_CHAR = "\ufffd"

_STREAM_SCHEMA = "STRUCT<data: BINARY, deflated: BOOLEAN>"
_FONT_SCHEMA = (
    f"STRUCT<unicode_map: {_STREAM_SCHEMA}, codec: STRING, widths: MAP<INT, DOUBLE>>"
)
_FORMS_SCHEMA = f"MAP<STRING, STRUCT<stream: {_STREAM_SCHEMA}, BBox: ARRAY<DOUBLE>, Matrix: ARRAY<DOUBLE>>>"
_PAGES_SCHEMA = f"ARRAY<STRUCT<streams: ARRAY<{_STREAM_SCHEMA}>, rotation: INT, fonts: MAP<STRING, {_FONT_SCHEMA}>, forms: {_FORMS_SCHEMA}>>"
_MARKS_SCHEMA = (
    "ARRAY<STRUCT<x0: DOUBLE, y0: DOUBLE, x1: DOUBLE, y1: DOUBLE, text: STRING>>"
)

_TOKEN_PATTERN = re.compile(
    rb"""(?:[\s\0]|%[^\r\n]*)*+(?:
        (?P<numbers>[-+.\d][-+.\d\s]*) | (?P<keyword>[^\s()<>\[\]/%]+|\Z) | /(?P<name>[^\s()<>\[\]/%]*)
        | (?P<string>\() | (?P<opening><<|\[) | (?P<closing>>>|\]) | <(?P<hex>[^>]*)> | (?P<stray>[)>])
    )""",
    re.VERBOSE,
)
_STRING_PART_PATTERN = re.compile(
    rb"\\([0-7]{1,3})|\\(\r\n|.)|[^\\()]+|[()]", re.DOTALL
)
_OBJECT_START_PATTERN = re.compile(rb"\b(\d++)\s++\d++\s++obj\b|\btrailer\b")
_IMAGE_END_PATTERN = re.compile(rb"\sEI\b")
_ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}
# Maps each page rotation to the transform into display coordinates (x increases rightwards, y downwards).
_ROTATION_MATRICES = {
    0: (1, 0, 0, -1, 0, 0),
    90: (0, 1, 1, 0, 0, 0),
    180: (-1, 0, 0, 1, 0, 0),
    270: (0, -1, -1, 0, 0, 0),
}
_IDENTITY_MATRIX = (1, 0, 0, 1, 0, 0)
_PAINT_OPERATORS = {b"S", b"s", b"f", b"F", b"f*", b"B", b"B*", b"b", b"b*"}
_WHITESPACE = b"\0\t\n\f\r "
# Standard encodings for simple fonts. Only the ASCII subset of StandardEncoding is decoded.
_CODECS = {
    "WinAnsiEncoding": "cp1252",
    "MacRomanEncoding": "mac_roman",
    "StandardEncoding": "ascii",
}
_DEFAULT_FONT = {"alphabet": {}, "codec": "ascii", "widths": {}}
# In thousandths of the font size: the gap between words, the gap that starts a new text run, and the default glyph width.
_WORD_GAP, _JUMP, _USUAL_WIDTH = 200, 1000, 556
_CHUNK_BYTES = 1 << 20
# Decoded values are flushed to Spark once they reach this byte size or count.
_RESULT_BYTES, _RESULT_VALUES = 1 << 20, 128
_PARSE_ERRORS = (
    ArithmeticError,
    AttributeError,
    EOFError,
    LookupError,
    RecursionError,
    TypeError,
    ValueError,
    zlib.error,
)


def parse_pdf_pages(documents_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Parse each document's `content` into one row per page, with `key_cols`, `page_no` and `marks`.

    A mark spans `x0`, `y0` (top left) to `x1`, `y1`; a `text` run is represented by its starting point.
    Every document produces at least one row, and `readable` is false where decoding failed. Pages are
    repartitioned before marks are extracted, so one huge document does not cause a straggler task.
    """
    page_key_cols = [*key_cols, "page_no"]
    return (
        documents_df.select(
            *key_cols,
            _make_safe_udf(split_pages, _PAGES_SCHEMA)("content").alias("pages"),
        )
        .selectExpr(
            *key_cols,
            "pages IS NOT NULL AS opened",
            "posexplode_outer(pages) AS (page_index, page)",
        )
        .selectExpr(*key_cols, "opened", "page_index + 1 AS page_no", "page")
        .repartition(task_count(documents_df.sparkSession), *page_key_cols)
        .withColumn("marks", _make_safe_udf(draw_page, _MARKS_SCHEMA)("page"))
        .selectExpr(
            *page_key_cols,
            "opened AND (page IS NULL OR marks IS NOT NULL) AS readable",
            "marks",
        )
    )


def _make_safe_udf(decode: Callable, result_type: str) -> Callable[[str], Column]:
    """Wrap `decode` in an Arrow UDF that returns null on any parse error, so a corrupt file cannot fail the job."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def try_decode(value: pa.Scalar) -> pa.Array:
        try:
            return pa.array([list(decode(value.as_py()))], arrow_type)
        except _PARSE_ERRORS:
            return pa.nulls(1, arrow_type)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _batch_results(map(try_decode, batch))

    return arrow_udf(decode_batches, spark_type)


def _batch_results(results: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Concatenate results into small batches. Pages are compressed, so input batch size does not bound output size."""
    buffer, buffer_bytes = [], 0
    for result in results:
        buffer.append(result)
        buffer_bytes += result.get_total_buffer_size()
        if buffer_bytes >= _RESULT_BYTES or len(buffer) >= _RESULT_VALUES:
            yield pa.concat_arrays(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def split_pages(data: bytes) -> Iterator[dict]:
    """Yield each page's content streams (still compressed), rotation, fonts and form XObjects."""
    if not data.startswith(b"%PDF-") or not data.rstrip(_WHITESPACE).endswith(b"%%EOF"):
        raise ValueError("not a complete PDF")
    objects, trailer = _read_objects(data)
    if "Encrypt" in trailer:
        raise ValueError("encrypted")

    def resolve(value):
        return objects[value[0]] if isinstance(value, tuple) else value

    stack = [(resolve(trailer["Root"])["Pages"], {})]
    visited = set()
    while stack:
        ref, inherited = stack.pop()
        if ref in visited:
            raise ValueError("the page tree has a cycle")
        visited.add(ref)
        node = inherited | resolve(ref)
        if "Kids" in node:
            stack += [(child, node) for child in reversed(resolve(node.pop("Kids")))]
            continue
        contents = resolve(node.get("Contents", []))
        streams = map(resolve, contents) if isinstance(contents, list) else [contents]
        resources = resolve(node.get("Resources", {}))
        fonts, xobjects = (
            resolve(resources.get(resource_type, {})).items()
            for resource_type in ("Font", "XObject")
        )
        forms = [
            (name, resolve(ref))
            for name, ref in xobjects
            if resolve(ref).get("Subtype") != "Image"
        ]
        yield {
            "streams": [stream["stream"] for stream in streams],
            "rotation": int(resolve(node.get("Rotate", 0))) % 360,
            "fonts": [
                (name, _parse_font(resolve(font), resolve)) for name, font in fonts
            ],
            "forms": [
                (name, tuple(map(resolve, map(form.get, ("stream", "BBox", "Matrix")))))
                for name, form in forms
            ],
        }


def _parse_font(font: dict, resolve: Callable) -> dict:
    encoding = resolve(font.get("Encoding"))
    if isinstance(encoding, dict) and "Differences" not in encoding:
        encoding = encoding.get("BaseEncoding")
    if (
        not encoding
        and "FontDescriptor" not in font
        and font.get("BaseFont") not in ("Symbol", "ZapfDingbats")
    ):
        encoding = "StandardEncoding"
    return {
        "unicode_map": (
            resolve(font["ToUnicode"])["stream"]
            if isinstance(font.get("ToUnicode"), tuple)
            else None
        ),
        "codec": _CODECS.get(str(encoding)),
        "widths": list(
            enumerate(
                map(resolve, resolve(font.get("Widths", []))),
                int(resolve(font.get("FirstChar", 0))),
            )
        ),
    }


def draw_page(page: dict) -> list[tuple]:
    """Extract the painted rectangles, horizontal and vertical lines, and text runs of a page from `split_pages`."""
    shapes = []
    text_runs = _extract_text_runs(_collect_shapes(_steps(page), shapes))
    return shapes + text_runs


def _steps(page: dict) -> Iterator[tuple]:
    """Yield each drawing instruction with the current graphics state."""
    fonts = {
        name: font
        | {
            "alphabet": _parse_unicode_cmap(font["unicode_map"]),
            "widths": dict(font["widths"]),
        }
        for name, font in page["fonts"]
    }
    state = {
        "view": _ROTATION_MATRICES[page["rotation"]],
        "font": _DEFAULT_FONT,
        "size": 0.0,
    }
    state_stack = []
    for operator, operands in _iter_instructions(page["streams"]):
        if operator == b"q":
            state_stack.append(dict(state))
        elif operator == b"Q" and state_stack:
            state = state_stack.pop()
        elif operator == b"cm":
            state["view"] = _multiply_matrices(operands, state["view"])
        elif operator == b"Tf":
            state["font"], state["size"] = (
                fonts.get(operands[0], _DEFAULT_FONT),
                operands[1],
            )
        elif operator in (b"Tc", b"Tw", b"Tz", b"TL"):
            state[operator] = operands[0]
        elif operator != b"Do":
            yield operator, operands, state
        elif form := dict(page["forms"]).get(operands[0]):
            if any(
                form_operator in (b"BT", b"Do")
                for form_operator, _ in _iter_instructions([form["stream"]])
            ):
                yield operator, form["BBox"], {
                    "view": _multiply_matrices(
                        form["Matrix"] or _IDENTITY_MATRIX, state["view"]
                    )
                }


def _collect_shapes(
    instructions: Iterable[tuple], shapes: list[tuple]
) -> Iterator[tuple]:
    """Append painted shapes to `shapes` and yield the remaining instructions."""
    path, point, start = [], None, None
    for operator, operands, state in instructions:
        matrix = state["view"]
        if operator == b"re":
            x, y, width, height = operands
            path.append(
                _transform_point(matrix, x, y)
                + _transform_point(matrix, x + width, y + height)
            )
        elif operator == b"m":
            point = start = _transform_point(matrix, *operands)
        elif operator in (b"l", b"h") and point:
            previous = point
            point = _transform_point(matrix, *operands) if operands else start
            if previous[0] == point[0] or previous[1] == point[1]:
                path.append(previous + point)
        elif operator in _PAINT_OPERATORS or operator == b"n":
            painted, path = path if operator in _PAINT_OPERATORS else [], []
            shapes += (
                (min(x0, x1), min(y0, y1), max(x0, x1), max(y0, y1), None)
                for x0, y0, x1, y1 in painted
            )
        elif operator == b"Do":
            xs, ys = zip(
                *(
                    _transform_point(matrix, x, y)
                    for x in operands[::2]
                    for y in operands[1::2]
                )
            )
            shapes.append((min(xs), min(ys), max(xs), max(ys), REPLACEMENT_CHAR))
        else:
            yield operator, operands, state


def _extract_text_runs(instructions: Iterable[tuple]) -> list[tuple]:
    """Group text into runs, splitting on moves and large gaps. Deduplicate overprinted runs, such as simulated bold."""
    line_matrix = _IDENTITY_MATRIX
    advance = 0.0
    in_run = False
    runs = []
    for operator, operands, state in instructions:
        if operator in (b"BT", b"Tm"):
            line_matrix = operands or _IDENTITY_MATRIX
            advance = 0.0
            in_run = False
        elif operator in (b"Td", b"TD", b"T*", b"'", b'"'):
            offset = (
                operands if operator in (b"Td", b"TD") else (0, -state.get(b"TL", 0))
            )
            line_matrix = _multiply_matrices((1, 0, 0, 1, *offset), line_matrix)
            advance = 0.0
            in_run = False
            if operator == b"TD":
                state[b"TL"] = -operands[1]
        for part in (
            operands[-1]
            if operator == b"TJ"
            else operands[-1:] if operator in (b"Tj", b"'", b'"') else ()
        ):
            if isinstance(part, float):
                if in_run and part < -_WORD_GAP:
                    runs[-1][1] += " "
                width = -part * state["size"] / 1000
                in_run = in_run and abs(part) < _JUMP
            else:
                if not in_run:
                    runs.append(
                        [
                            _transform_point(
                                state["view"],
                                line_matrix[4] + advance * line_matrix[0],
                                line_matrix[5] + advance * line_matrix[1],
                            ),
                            "",
                        ]
                    )
                text, width = _decode_text(part, state)
                runs[-1][1], in_run = runs[-1][1] + text, True
            advance += width * state.get(b"Tz", 100) / 100
    return [(x, y, x, y, text) for (x, y), text in dict.fromkeys(map(tuple, runs))]


def _multiply_matrices(left: Matrix, right: Matrix) -> Matrix:
    (a, b, c, d, x, y), (p, q, r, s, u, v) = left, right
    return (
        a * p + b * r,
        a * q + b * s,
        c * p + d * r,
        c * q + d * s,
        x * p + y * r + u,
        x * q + y * s + v,
    )


def _transform_point(matrix: Matrix, x: float, y: float) -> tuple[float, float]:
    """Transform a point to display coordinates, rounded to two decimals so that coincident edges compare equal."""
    a, b, c, d, tx, ty = matrix
    return (
        round((x * a + y * c + tx) * 100) / 100,
        round((x * b + y * d + ty) * 100) / 100,
    )


def _decode_text(encoded: bytes, state: dict) -> tuple[str, float]:
    """Decode a PDF string and return its text and advance width."""
    font, codes = state["font"], encoded
    if font["alphabet"]:
        code_length = len(next(iter(font["alphabet"])))
        parts = [
            encoded[offset : offset + code_length]
            for offset in range(0, len(encoded), code_length)
        ]
        text = "".join(font["alphabet"].get(part, REPLACEMENT_CHAR) for part in parts)
        codes = list(map(int.from_bytes, parts))
    else:
        text = (
            encoded.decode(font["codec"], "replace")
            if font["codec"]
            else REPLACEMENT_CHAR * len(encoded)
        )
    glyphs_width = (
        sum(map(font["widths"].get, codes, [_USUAL_WIDTH] * len(codes)))
        * state["size"]
        / 1000
    )
    return text, glyphs_width + len(codes) * state.get(b"Tc", 0) + codes.count(
        ord(" ")
    ) * state.get(b"Tw", 0)


def _parse_unicode_cmap(unicode_map: dict | None) -> dict[bytes, str]:
    """Parse a ToUnicode CMap into a mapping from character code to text."""
    cmap = {}
    for operator, operands in _iter_instructions([unicode_map] if unicode_map else []):
        if operator == b"endbfchar":
            cmap.update(zip(operands[::2], operands[1::2]))
        elif operator == b"endbfrange":
            for low, high, target in zip(operands[::3], operands[1::3], operands[2::3]):
                for offset in range(
                    int.from_bytes(high[-2:]) - int.from_bytes(low[-2:]) + 1
                ):
                    cmap[_increment_code(low, offset)] = (
                        target[offset]
                        if isinstance(target, list)
                        else _increment_code(target, offset)
                    )
    return {code: text.decode("utf-16-be", "replace") for code, text in cmap.items()}


def _increment_code(code: bytes, offset: int) -> bytes:
    return (int.from_bytes(code) + offset).to_bytes(len(code))


def _read_objects(data: bytes) -> tuple[dict, dict]:
    """Read all indirect objects and the trailer. A sequential scan keeps the latest revisions without an xref table."""
    objects, trailer, position = {}, {}, 0
    while match := _OBJECT_START_PATTERN.search(data, position):
        keyword, (value, *_), position = next(_iter_operators(data, match.end()))
        if keyword == b"stream":
            start = data.index(b"\n", position) + 1
            declared_length = (
                max(int(value["Length"]), 0)
                if isinstance(value.get("Length"), float)
                else 0
            )
            position = data.index(b"endstream", start + declared_length)
            value["stream"] = {
                "data": data[start:position],
                "deflated": bool(value.get("Filter")),
            }
        object_type = value.get("Type") if isinstance(value, dict) else None
        if not match[1] or object_type == "XRef":
            trailer |= value
        elif object_type == "ObjStm":
            stream_values = next(_iter_operators(b"".join(_inflate(value["stream"]))))[
                1
            ]
            index_size = 2 * int(value["N"])
            objects.update(
                zip(map(int, stream_values[:index_size:2]), stream_values[index_size:])
            )
        else:
            objects[int(match[1])] = value
    return objects, trailer


def _inflate(stream: dict) -> Iterator[bytes]:
    data = stream["data"]
    decompressor = zlib.decompressobj()
    for start in range(0, len(data), _CHUNK_BYTES):
        raw_chunk = data[start : start + _CHUNK_BYTES]
        if not stream["deflated"]:
            yield raw_chunk
        while (
            stream["deflated"]
            and not decompressor.eof
            and (chunk := decompressor.decompress(raw_chunk, _CHUNK_BYTES))
        ):
            raw_chunk = decompressor.unconsumed_tail
            yield chunk
    if stream["deflated"] and not decompressor.eof:
        raise ValueError("the stream is cut off")


def _iter_instructions(streams: list[dict]) -> Iterator[tuple[bytes, list]]:
    """Yield (operator, operands) from consecutive streams, buffering instructions that span a chunk boundary."""
    buffer = b""
    for chunk in chain.from_iterable(
        chain(_inflate(stream), [b"\n"]) for stream in streams
    ):
        buffer = (buffer + chunk).lstrip(_WHITESPACE)
        consumed = 0
        with suppress(EOFError):
            for operator, operands, end in _iter_operators(
                buffer[: max(map(buffer.rfind, _WHITESPACE)) + 1]
            ):
                if operator:
                    consumed = end
                    yield operator, operands
        buffer = buffer[consumed:]
    next(
        _iter_operators(buffer)
    )  # Raises if the remaining bytes contain an unterminated string


def _require_match(match: re.Match | None) -> re.Match:
    if match is None:
        raise EOFError("the data ends too early")
    return match


def _iter_operators(
    data: bytes, position: int = 0
) -> Iterator[tuple[bytes, list, int]]:
    """Yield each operator with its operands and end position. Indirect references are represented as 1-tuples."""
    operands, stack = [], []
    while True:
        token = _require_match(_TOKEN_PATTERN.match(data, position))
        token_type = token.lastgroup
        position = token.end()
        text = token[token_type]
        if token_type == "numbers":
            operands += map(float, text.split())
        elif token_type == "name":
            operands.append(text.decode("latin-1"))
        elif token_type == "string":
            text, position = _read_string(data, position)
            operands.append(text)
        elif token_type == "hex":
            digits = b"".join(text.split()).decode()
            operands.append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
        elif token_type == "opening":
            stack.append(operands)
            operands = []
        elif token_type == "closing":
            items, operands = operands, stack.pop()
            operands.append(
                items if text == b"]" else dict(zip(items[::2], items[1::2]))
            )
        elif token_type == "stray":
            raise ValueError("a bracket closes nothing")
        elif text == b"R":
            operands[-2:] = [(int(operands[-2]),)]
        elif text in (b"true", b"false", b"null"):
            operands.append(text == b"true")
        else:
            if text == b"ID":
                position = _require_match(
                    _IMAGE_END_PATTERN.search(data, position)
                ).end()
            yield text, operands, position
            if not text:
                return
            operands = []


def _read_string(data: bytes, position: int) -> tuple[bytes, int]:
    text, depth = bytearray(), 1
    while True:
        part = _require_match(_STRING_PART_PATTERN.match(data, position))
        depth = depth + (part[0] == b"(") - (part[0] == b")")
        position = part.end()
        if not depth:
            return bytes(text), position
        octal, escaped = part.groups()
        text += (
            bytes([int(octal, 8) % 256])
            if octal
            else _ESCAPES.get(escaped, escaped or part[0])
        )
