-- uses: note_words
SELECT DISTINCT notes, length,
    unnest(list_transform(range(1, len(words) - length + 2), lambda i: array_to_string(words[i:i + length - 1], ' ')))
        AS phrase
FROM (SELECT *, unnest([1, 2, 3]) AS length FROM note_words)
