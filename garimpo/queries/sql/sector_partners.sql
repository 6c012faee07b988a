SELECT * FROM partners
