-- Live allergy entries (delete flag false or NULL) with their 1-based position.
SELECT MRN, CAST(pos AS INTEGER) AS position, a.Allergen AS Allergen, a.IsDeleted AS IsDeleted
FROM (SELECT MRN, unnest(Allergies) AS a, unnest(range(1, len(Allergies) + 1)) AS pos
      FROM patient WHERE Allergies IS NOT NULL)
WHERE a IS NOT NULL AND COALESCE(a.IsDeleted, false) = false
