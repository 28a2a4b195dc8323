CASE WHEN regexp_full_match($1, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?') AND NOT starts_with($1, '0000')
     THEN TRY_CAST(left($1, 10) AS DATE) END
