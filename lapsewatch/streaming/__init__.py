"""Restartable streaming jobs that process new input files incrementally.

Each call processes the files added since the last call with the same ``out_dir``, then returns
the stored result. Late and duplicate rows can arrive at any time, so no job sets a watermark.
"""
