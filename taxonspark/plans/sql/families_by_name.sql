-- Families whose name contains 'ACEAE' under LIKE rules with only A-Z folded.
SELECT * FROM families
WHERE translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      LIKE '%' || translate('ACEAE', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'
ORDER BY name, id
