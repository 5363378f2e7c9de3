-- uses: build_fact
SELECT * FROM build_fact
