"""Regional epidemic feeds: cumulative case, test and vaccination counts per state and day."""
