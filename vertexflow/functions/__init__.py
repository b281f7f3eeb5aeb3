"""Column expressions: identifier codecs and the firewall rule."""

from vertexflow.functions.encoding import edge_id, percent_decode, percent_encode, property_bag

__all__ = ["edge_id", "percent_decode", "percent_encode", "property_bag"]
