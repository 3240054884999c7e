"""A minimal ONNX model, serialized manually so the tests do not need a model file."""

FLOAT = 1


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_field(field_number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return _encode_varint(field_number * 8) + _encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            _encode_varint(field_number * 8 + 2)
            + _encode_varint(len(payload))
            + payload
        )

    return b"".join(encode_field(*field) for field in fields)


def build_channel_means_network() -> bytes:
    """Build a serialized ONNX model that computes the per-channel mean of an image."""
    float_tensor = _encode_message((1, _encode_message((1, FLOAT))))
    node = _encode_message((1, "image"), (2, "means"), (4, "GlobalAveragePool"))
    graph_input, graph_output = (
        _encode_message((1, name), (2, float_tensor)) for name in ("image", "means")
    )
    graph = _encode_message(
        (1, node), (2, "channel means"), (11, graph_input), (12, graph_output)
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))
