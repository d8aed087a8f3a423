-- One row per visit and taxon present at it, over the sheet's full list of taxa.
SELECT row_id, region, survey_number, site, upper(taxon) AS taxon
FROM {visited} UNPIVOT (cover FOR taxon IN (
    chara, ceratophyllum, hydrilla, najas_guadalupensis, najas_marina, potamogeton, vallisneria,
    utricularia, typha, cladium, eleocharis, nymphaea, nuphar, pistia, eichhornia, salvinia, lemna,
    ludwigia, sagittaria, pontederia, panicum, polygonum, hydrocotyle, bacopa, nitella, myriophyllum,
    azolla, scirpus, thalia, nelumbo, periphyton, filamentous_algae))
WHERE cover <> 0
