-- Member rows whose name is only ASCII letters and digits (empty allowed).
SELECT * FROM members WHERE regexp_full_match(name, '[A-Za-z0-9]*')
