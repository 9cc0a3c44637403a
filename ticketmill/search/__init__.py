"""Top-k search by vector distance or lexical similarity, without materializing all pairs."""
