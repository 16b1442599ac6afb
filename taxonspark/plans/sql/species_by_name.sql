-- Species whose epithet contains 'ENS' under LIKE rules with only A-Z folded.
SELECT * FROM species
WHERE translate(specific_epithet, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      LIKE '%' || translate('ENS', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') || '%'
