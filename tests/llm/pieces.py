"""Brute-force enumeration of segmentations, using only the SentencePiece library's vocabulary lookup."""

from functools import cache

from sentencepiece import SentencePieceProcessor

from flatcast.llm.lattice import read_model


@cache
def processor():
    return SentencePieceProcessor(model_proto=read_model())


def all_segmentations(text):
    def segment(suffix):
        if not suffix:
            return [()]
        prefixes = [
            ((processor().piece_to_id(suffix[:end]),), end)
            for end in range(1, len(suffix) + 1)
        ]
        prefixes = [
            (ids, end) for ids, end in prefixes if ids != (processor().unk_id(),)
        ]
        byte_fallback = tuple(
            processor().piece_to_id(f"<0x{byte:02X}>") for byte in suffix[0].encode()
        )
        return [
            ids + tail
            for ids, end in prefixes or [(byte_fallback, 1)]
            for tail in segment(suffix[end:])
        ]

    return segment("▁" + text.replace(" ", "▁"))
