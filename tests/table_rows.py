def rows(df, order=True):
    """All rows as tuples, in a stable order unless ``order`` is False."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=repr) if order else out
