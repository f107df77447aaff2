"""Builders for synthetic listing pages and PDFs."""

import zlib

CELL_WIDTH, CELL_HEIGHT = 90, 20
WIN_ANSI = b"/Encoding /WinAnsiEncoding"


def build_listing_page(*hrefs: str) -> str:
    links = "".join(f'<li><a href="{href}">List</a></li>' for href in hrefs)
    return f'<html><a href="/help.pdf">Help</a><div class="rich_text__summary"><ul>{links}</ul></div></html>'


def draw_text(x: float, y: float, text: str) -> bytes:
    escaped = (
        text.encode("cp1252")
        .replace(b"\\", b"\\\\")
        .replace(b"(", b"\\(")
        .replace(b")", b"\\)")
    )
    return b"BT /F1 6 Tf %g %g Td (%s) Tj ET\n" % (x, y, escaped)


def draw_table(rows: list[list[str]], left: float = 15, top: float = 790) -> bytes:
    """Return a PDF content stream that draws a table of rectangular cells, last row first."""
    operations = []
    for row_index, row in enumerate(rows):
        for column_index, text in enumerate(row):
            x, y = left + column_index * CELL_WIDTH, top - (row_index + 1) * CELL_HEIGHT
            operations.append(b"%g %g %d %d re S\n" % (x, y, CELL_WIDTH, CELL_HEIGHT))
            operations += [
                draw_text(x + 3, y + 12 - 8 * index, line)
                for index, line in enumerate(text.splitlines())
            ]
    return b"".join(reversed(operations))


def build_stream_object(
    data: bytes, compress: bool = False, entries: bytes = b""
) -> bytes:
    if compress:
        data = zlib.compress(data)
        entries = entries + b" /Filter /FlateDecode"
    return b"<< /Length %d %s >>\nstream\n%s\nendstream" % (len(data), entries, data)


def assemble_pdf(objects: dict[int, bytes]) -> bytes:
    """Serialize numbered objects into a PDF. Object 1 must be the catalog."""
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % item for item in objects.items())
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\nstartxref\n0\n%%EOF\n"


def pdf(
    *pages: bytes,
    compress: bool = False,
    rotation: int = 0,
    unicode_map: bytes = b"",
    font: bytes = WIN_ANSI,
) -> bytes:
    """Build a PDF from one content stream per page. Later pages get lower object numbers."""
    object_numbers = [10 + 2 * index for index in reversed(range(len(pages)))]
    kids = b" ".join(b"%d 0 R" % number for number in object_numbers)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] /Rotate %d /Resources 5 0 R >>"
        % (kids, rotation),
        3: b"<< /Type /Font %s >>" % (b"/ToUnicode 4 0 R" if unicode_map else font),
        4: build_stream_object(unicode_map, compress),
        5: b"<< /Font << /F1 3 0 R /Signs 9 0 R >> /XObject << /Logo 6 0 R /Inset 7 0 R /Shade 8 0 R >> >>",
        6: build_stream_object(b"", entries=b"/Subtype /Image"),
        7: build_stream_object(
            draw_text(5, 5, "Office"),
            entries=b"/Subtype /Form /BBox [0 0 40 20] /Matrix [2 0 0 2 0 0]",
        ),
        8: build_stream_object(
            b"0 0 600 850 re f", entries=b"/Subtype /Form /BBox [0 0 600 850]"
        ),
        9: b"<< /Type /Font /BaseFont /Symbol >>",
    }
    for number, page in zip(object_numbers, pages):
        objects[number] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            number + 1
        )
        objects[number + 1] = build_stream_object(page, compress)
    return assemble_pdf(dict(sorted(objects.items())))


def build_decision_list_pdf(*listings: tuple[int, str]) -> bytes:
    return pdf(
        draw_table(
            [
                ["Application Number", "Decision"],
                *([str(number), decision] for number, decision in listings),
            ]
        )
    )
