"""Operations on DataFrames of points. A point is a row with a ``features array<double>`` column."""
