-- The finite decimal number that the column text spells, or null.
CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
