SELECT * FROM detail_prior WHERE dt BETWEEN DATE '2017-11-25' AND DATE '2017-12-03'
