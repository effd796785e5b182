"""Encode and decode small media files for tests, independently of framelake."""

import struct
import zlib
from collections import defaultdict
from itertools import accumulate, batched, islice, product

import numpy as np

_ZIGZAG_COORDS = sorted(
    product(range(8), range(8)), key=lambda pos: (sum(pos), pos[1 - sum(pos) % 2])
)
_ZIGZAG_INDICES = tuple(zip(*_ZIGZAG_COORDS))
_DCT_BASIS = np.cos(np.outer(range(8), np.arange(8) + 0.5) * np.pi / 8) / (
    [[8**0.5]] + [[2]] * 7
)


def make_image(height, width, *patches):
    """Return a black BGR image with each (x_min, y_min, x_max, y_max, color) patch filled in."""
    pixels = np.zeros((height, width, 3), np.uint8)
    for x_min, y_min, x_max, y_max, color in patches:
        pixels[y_min:y_max, x_min:x_max] = color
    return pixels


def png(pixels):
    """Encode grayscale, BGR or BGRA pixels as PNG."""
    pixels = pixels.reshape(*pixels.shape[:2], -1)
    height, width, channels = pixels.shape
    order, color_type = {1: ([0], 0), 3: ([2, 1, 0], 2), 4: ([2, 1, 0, 3], 6)}[channels]
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0),
        b"IDAT"
        + zlib.compress(b"".join(b"\0" + row[:, order].tobytes() for row in pixels)),
        b"IEND",
    )
    encoded = (
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(encoded)


def read_png(content):
    """Decode an 8-bit PNG to BGR, or return None if the content is not a complete PNG."""
    if not content.startswith(b"\x89PNG") or content[-8:-4] != b"IEND":
        return None
    width, height, _, color_type = struct.unpack_from(">IIBB", content, 16)
    channels = {0: 1, 2: 3, 6: 4}[color_type]
    offset, compressed = 8, b""
    while offset < len(content):
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        compressed += (
            content[offset + 8 : offset + 8 + size] if chunk_type == b"IDAT" else b""
        )
        offset += size + 12
    scanlines = (
        np.frombuffer(zlib.decompress(compressed), np.uint8)
        .reshape(height, -1)
        .tolist()
    )
    rows = [[0] * (width + 1) * channels]
    for filter_type, *scanline in scanlines:
        row = [0] * channels
        for index, value in enumerate(scanline):
            left, up, up_left = row[index], rows[-1][index + channels], rows[-1][index]
            paeth = min(
                (left, up, up_left),
                key=lambda neighbor: abs(left + up - up_left - neighbor),
            )
            row.append(
                (value + (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
        rows.append(row)
    pixels = np.array(rows, np.uint8).reshape(height + 1, width + 1, channels)[1:, 1:]
    return pixels[:, :, [0, 0, 0] if channels == 1 else [2, 1, 0]]


def jpeg(spark, pixels, orientation=None, byte_order=">"):
    """Encode pixels as JPEG with Java ImageIO, optionally adding an EXIF orientation tag."""
    jvm = spark._jvm
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(png(pixels))
    )
    output = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpg", output)
    content = bytes(output.toByteArray())
    if orientation is None:
        return content
    tiff = struct.pack(
        f"{byte_order}HIHHHIHHI", 42, 8, 1, 0x0112, 3, 1, orientation, 0, 0
    )
    exif = b"Exif\0\0" + (b"MM" if byte_order == ">" else b"II") + tiff
    return (
        content[:20]
        + b"\xff\xe1"
        + struct.pack(">H", len(exif) + 2)
        + exif
        + content[20:]
    )


def read_jpeg(content):
    """Decode a baseline JPEG without subsampling to BGR, ignoring EXIF orientation.

    Return None if the content is not a complete JPEG.
    """
    if not (content.startswith(b"\xff\xd8") and content.endswith(b"\xff\xd9")):
        return None
    segments, offset = defaultdict(bytes), 2
    while 0xDA not in segments:
        marker, size = struct.unpack_from(">xBH", content, offset)
        segments[marker] += content[offset + 4 : offset + 2 + size]
        offset += 2 + size
    quant_tables = {table[0]: table[1:] for table in batched(segments[0xDB], 65)}
    codes = _parse_huffman_codes(iter(segments[0xC4]))
    bits = iter(
        "".join(f"{byte:08b}" for byte in content[offset:].replace(b"\xff\0", b"\xff"))
    )

    height, width, channels = struct.unpack_from(">xHHB", segments[0xC0])
    planes = np.full((3, height + 7, width + 7), 128.0)
    for y, x, channel in product(
        range(0, height, 8), range(0, width, 8), range(channels)
    ):
        dc, ac = divmod(segments[0xDA][2 + 2 * channel], 16)
        quant_table = quant_tables[segments[0xC0][8 + 3 * channel]]
        coefficients = np.zeros((8, 8))
        coefficients[_ZIGZAG_INDICES] = (
            _decode_jpeg_block(bits, codes[dc], codes[16 + ac]) * quant_table
        )
        prev_pos = (y, x - 8) if x else (y - 8, (width - 1) // 8 * 8)
        prev_mean = (
            planes[channel, prev_pos[0] :, prev_pos[1] :][:8, :8].mean()
            if x or y
            else 128
        )
        planes[channel, y : y + 8, x : x + 8] = (
            _DCT_BASIS.T @ coefficients @ _DCT_BASIS + prev_mean
        )
    luma, cb, cr = planes[:, :height, :width].clip(0, 255) - np.reshape(
        [0, 128, 128], (3, 1, 1)
    )
    green = luma - 0.344136 * cb - 0.714136 * cr
    return np.dstack([luma + 1.772 * cb, green, luma + 1.402 * cr]).clip(0, 255)


def _parse_huffman_codes(data):
    codes = {}
    for table_id in data:
        codes[table_id], code = {}, 0
        for length, count in enumerate(list(islice(data, 16)), 1):
            for symbol in islice(data, count):
                codes[table_id][f"{code:0{length}b}"] = symbol
                code += 1
            code *= 2
    return codes


def _decode_jpeg_block(bits, dc_codes, ac_codes):
    block = []
    while len(block) < 64:
        codes = ac_codes if block else dc_codes
        zero_run, size = divmod(
            next(codes[code] for code in accumulate(bits) if code in codes), 16
        )
        if block and not zero_run and not size:
            break
        value = int("0" + "".join(islice(bits, size)), 2)
        block += [0] * zero_run + [
            value if 2 * value >= 2**size else value - 2**size + 1
        ]
    return np.array(block + [0] * (64 - len(block)))


def encode_riff_chunk(chunk_id, payload):
    return (
        chunk_id
        + struct.pack("<I", len(payload))
        + payload
        + b"\0" * (len(payload) % 2)
    )


def avi(frames, rate=10, scale=1, extra_chunks=b""):
    """Encode BGR frames as uncompressed AVI, inserting ``extra_chunks`` after each frame."""
    height, width, _ = frames[0].shape
    padding = b"\0" * (-3 * width % 4)
    stream = encode_riff_chunk(
        b"strh", struct.pack("<8s12xII4xI20x", b"vidsDIB ", scale, rate, len(frames))
    )
    stream += encode_riff_chunk(
        b"strf", struct.pack("<IiiHH24x", 40, width, height, 1, 24)
    )
    header = encode_riff_chunk(
        b"LIST",
        b"hdrl"
        + encode_riff_chunk(b"avih", bytes(56))
        + encode_riff_chunk(b"LIST", b"strl" + stream),
    )
    bitmaps = (
        b"".join(row.tobytes() + padding for row in frame[::-1]) for frame in frames
    )
    movi_list = encode_riff_chunk(
        b"LIST",
        b"movi"
        + b"".join(encode_riff_chunk(b"00db", data) + extra_chunks for data in bitmaps),
    )
    return encode_riff_chunk(b"RIFF", b"AVI " + header + movi_list)


def read_avi(content):
    """Return the frame rate, declared frame count and complete frames of an AVI.

    The ``movi`` list must contain only frame chunks.
    """
    if not content.startswith(b"RIFF") or b"movi" not in content:
        return 0.0, 0, []
    scale, rate, _, frame_count = struct.unpack_from(
        "<4I", content, content.index(b"strh") + 28
    )
    width, height = struct.unpack_from("<ii", content, content.index(b"strf") + 12)
    chunk_size = 8 + height * (3 * width + -3 * width % 4)
    data = np.frombuffer(content, np.uint8)[content.index(b"movi") + 4 :]
    chunks = data[: len(data) // chunk_size * chunk_size].reshape(-1, chunk_size)
    frames = (chunk[8:].reshape(height, -1)[::-1, : 3 * width] for chunk in chunks)
    return (
        rate / scale,
        frame_count,
        [frame.reshape(height, width, 3) for frame in frames],
    )


def write_files(folder, files):
    """Write a mapping of file names to bytes under ``folder`` and return its path as a string."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
