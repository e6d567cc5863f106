"""Column expressions: NULL markers, lenient casts, list decoders and text keys."""
